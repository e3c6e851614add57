-- The PSI of each input in each month against the first month.
-- uses: profile_values
WITH months AS (
    SELECT snapshot_date, feature, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS numbers
    FROM profile_values
    WHERE is_input
    GROUP BY ALL
),
earliest AS (SELECT *, @decile_cuts(numbers) AS cuts FROM months QUALIFY snapshot_date = min(snapshot_date) OVER ()),
sizes AS (
    SELECT
        later.*, earliest.snapshot_date AS reference_snapshot, cuts,
        @bin_sizes(earliest.numbers) AS expected, @bin_sizes(later.numbers) AS actual
    FROM earliest
    JOIN months AS later ON later.feature = earliest.feature AND later.snapshot_date > earliest.snapshot_date
)
SELECT
    snapshot_date, feature, reference_snapshot, len(cuts)::INTEGER AS cut_count,
    len(list_filter(numbers, lambda item: item < cuts[1] OR item > cuts[-1])) AS outside_rows,
    CASE
        WHEN len(cuts) = 0 OR len(numbers) = 0 THEN NULL
        WHEN len(cuts) <= 2 THEN 0
        ELSE list_sum(@psi_terms(actual_shares))
    END AS psi
FROM (SELECT *, @bin_shares(expected) AS expected_shares, @bin_shares(actual) AS actual_shares FROM sizes)
