-- The alerts of each month.
-- uses: monitoring_history_baseline
SELECT
    snapshot_date, auc, arg_min(auc, snapshot_date) OVER () AS baseline_auc, psi_pd_score,
    coalesce(baseline_auc - auc > 0.05, false) AS auc_drop_alert,
    coalesce(auc < 0.8, false) AS low_auc_alert,
    CASE
        WHEN psi_pd_score > 0.3 THEN 'severe'
        WHEN psi_pd_score > 0.2 THEN 'shift'
        WHEN psi_pd_score <= 0.2 THEN 'stable'
    END AS psi_level
FROM monitoring_history_baseline
