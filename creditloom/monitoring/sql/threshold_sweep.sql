-- The confusion counts of each month and threshold.
-- uses: labelled_scores
SELECT *,
    (tp + tn) / (tp + fp + tn + fn) AS accuracy, (tp + fp) / (tp + fp + tn + fn) AS predicted_default_rate,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM (
    SELECT
        snapshot_date, threshold_pct,
        count(*) FILTER (pd_score >= threshold_pct / 100 AND label_default = 1) AS tp,
        count(*) FILTER (pd_score >= threshold_pct / 100 AND label_default = 0) AS fp,
        count(*) FILTER (pd_score < threshold_pct / 100 AND label_default = 0) AS tn,
        count(*) FILTER (pd_score < threshold_pct / 100 AND label_default = 1) AS fn
    FROM (SELECT *, unnest(range(0, 101, 5))::INTEGER AS threshold_pct FROM labelled_scores)
    GROUP BY ALL
)
