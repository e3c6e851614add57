-- Each month's drift against the first month with scores.
-- uses: score_bins
SELECT
    snapshot_date, len(scores) AS scored_rows,
    len(list_filter(scores, lambda item: item < cuts[1] OR item > cuts[-1])) AS outside_rows,
    if(len(cuts) > 2, list_sum(terms), 0) AS psi,
    CASE WHEN psi > 0.3 THEN 'severe' WHEN psi > 0.2 THEN 'shift' ELSE 'stable' END AS psi_level
FROM score_bins
QUALIFY reference_snapshot = min(reference_snapshot) OVER ()
