-- The AUC of every scored month.
-- uses: scored_loans
SELECT
    snapshot_date, scored_rows, coalesce(len(bad_scores), 0) AS positives, coalesce(len(good_scores), 0) AS negatives,
    @pair_auc(bad_scores) AS auc
FROM (
    SELECT
        snapshot_date, count(pd_score) AS scored_rows,
        list(pd_score) FILTER (label_default = 1 AND pd_score IS NOT NULL) AS bad_scores,
        list(pd_score) FILTER (label_default = 0 AND pd_score IS NOT NULL) AS good_scores
    FROM scored_loans
    GROUP BY ALL
)
