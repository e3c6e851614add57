-- The drift between the last two scored months, bin by bin.
-- uses: score_bins
SELECT
    snapshot_date, reference_snapshot, unnest(range(1, len(cuts)))::INTEGER AS bin,
    unnest(cuts[:-2]) AS lower_cut, unnest(cuts[2:]) AS upper_cut,
    unnest(expected) AS expected_count, unnest(actual) AS actual_count,
    unnest(expected_shares) AS expected_share, unnest(actual_shares) AS actual_share, unnest(terms) AS psi_term
FROM score_bins
WHERE len(cuts) > 2 AND reference_snapshot = (SELECT list_sort(list(DISTINCT snapshot_date))[-2] FROM past_scores)
