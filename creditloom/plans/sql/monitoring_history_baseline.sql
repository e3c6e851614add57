-- Monthly performance, with drift against the first labelled month.
-- uses: monthly_performance, labelled_drift
SELECT monthly_performance.*, psi AS psi_pd_score, reference_snapshot AS psi_reference_snapshot
FROM monthly_performance LEFT JOIN labelled_drift USING (snapshot_date)
QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY reference_snapshot) = 1
