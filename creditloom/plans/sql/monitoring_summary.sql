-- The newest month's AUC and its drift against the month before.
-- uses: auc_by_snapshot, psi_latest_pair_bins
WITH newest AS (
    SELECT *, lag(snapshot_date) OVER months AS month_before, lag(scored_rows) OVER months AS rows_before
    FROM auc_by_snapshot
    WINDOW months AS (ORDER BY snapshot_date)
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT
    'AUC' AS metric, snapshot_date, auc AS value,
    'Alert if AUC drops > 0.05 from training/val baseline' AS rule, NULL::DATE AS reference_snapshot
FROM newest WHERE auc IS NOT NULL
UNION ALL
SELECT
    'PSI_pd_score', snapshot_date,
    if(scored_rows > 0 AND rows_before > 0, (SELECT coalesce(sum(psi_term), 0) FROM psi_latest_pair_bins), NULL),
    'Alert if PSI > 0.2 (shift), > 0.3 (severe)', month_before
FROM newest WHERE month_before IS NOT NULL
