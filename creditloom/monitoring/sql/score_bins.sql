-- The bins of all scores of each month under the cuts of every earlier month, where both have scores.
-- uses: scored_loans
WITH months AS (
    SELECT snapshot_date, list(pd_score ORDER BY pd_score) AS scores
    FROM scored_loans
    WHERE pd_score IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT
        later.snapshot_date, earlier.snapshot_date AS reference_snapshot, cuts, later.scores,
        @bin_sizes(earlier.scores) AS expected, @bin_sizes(later.scores) AS actual
    FROM (SELECT *, @decile_cuts(scores) AS cuts FROM months) AS earlier
    JOIN months AS later ON later.snapshot_date > earlier.snapshot_date
)
SELECT *, @psi_terms(actual_shares) AS terms
FROM (SELECT *, @bin_shares(expected) AS expected_shares, @bin_shares(actual) AS actual_shares FROM sizes)
