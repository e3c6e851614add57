-- Accuracy and default rates of each month's pairs of score and label.
-- uses: labelled_scores
SELECT
    snapshot_date, count(*) AS pairs,
    avg(((pd_score >= 0.5) = (label_default = 1))::INTEGER) AS accuracy,
    avg(label_default) AS actual_default_rate,
    avg((pd_score >= 0.5)::INTEGER) AS predicted_default_rate,
    avg(pd_score) AS mean_score
FROM labelled_scores
GROUP BY ALL
