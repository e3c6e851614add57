-- The points of the monitoring charts.
-- uses: monitoring_history_baseline
SELECT
    snapshot_date, metric,
    CASE
        WHEN metric IN ('auc', 'accuracy') THEN 'performance'
        WHEN metric = 'psi_pd_score' THEN 'drift'
        ELSE 'default_rate'
    END AS chart,
    dense_rank() OVER (ORDER BY snapshot_date)::INTEGER AS point_no, value,
    CASE metric WHEN 'auc' THEN 0.8 WHEN 'psi_pd_score' THEN 0.2 END::DOUBLE AS threshold
FROM monitoring_history_baseline
UNPIVOT INCLUDE NULLS (value FOR metric IN (auc, accuracy, psi_pd_score, actual_default_rate, predicted_default_rate))
