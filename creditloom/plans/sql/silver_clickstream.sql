-- The typed visits of the default months.
-- uses: typed_clicks
SELECT *, date_trunc('month', snapshot_date)::DATE AS snapshot_month
FROM typed_clicks
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
