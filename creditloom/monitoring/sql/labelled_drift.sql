-- The PSI of each month's labelled scores against those of every earlier month.
-- uses: labelled_scores
WITH months AS (SELECT snapshot_date, list(pd_score ORDER BY pd_score) AS scores FROM labelled_scores GROUP BY ALL),
sizes AS (
    SELECT
        later.snapshot_date, earlier.snapshot_date AS reference_snapshot, cuts,
        @bin_sizes(earlier.scores) AS expected, @bin_sizes(later.scores) AS actual
    FROM (SELECT *, @decile_cuts(scores) AS cuts FROM months) AS earlier
    JOIN months AS later ON later.snapshot_date > earlier.snapshot_date
)
SELECT snapshot_date, reference_snapshot, if(len(cuts) > 2, list_sum(@psi_terms(actual_shares)), 0) AS psi
FROM (SELECT *, @bin_shares(expected) AS expected_shares, @bin_shares(actual) AS actual_shares FROM sizes)
