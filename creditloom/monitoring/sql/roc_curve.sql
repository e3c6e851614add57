-- The ROC point of every distinct score.
-- uses: labelled_scores
SELECT
    threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
    row_number() OVER (ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1 AS is_ks_point
FROM (
    SELECT DISTINCT
        pd_score AS threshold,
        sum(label_default) OVER (ORDER BY pd_score DESC) AS tp,
        sum(1 - label_default) OVER (ORDER BY pd_score DESC) AS fp,
        sum(label_default) OVER () AS positives, sum(1 - label_default) OVER () AS negatives
    FROM labelled_scores
)
