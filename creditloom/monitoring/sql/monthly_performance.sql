-- AUC, accuracy and default rates of each month with labelled scores.
-- uses: labelled_scores, auc_by_snapshot
SELECT
    snapshot_date, auc,
    avg(((pd_score >= 0.5) = (label_default = 1))::INTEGER) AS accuracy,
    avg(label_default) AS actual_default_rate,
    avg((pd_score >= 0.5)::INTEGER) AS predicted_default_rate
FROM labelled_scores JOIN auc_by_snapshot USING (snapshot_date)
GROUP BY ALL
