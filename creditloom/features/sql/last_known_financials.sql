-- Each customer's latest visible financial record at every month start.
-- uses: silver_financials, month_starts
SELECT DISTINCT ON (customer_id, month_start)
    customer_id, month_start AS snapshot_date, records.snapshot_date AS record_date,
    records.* EXCLUDE (customer_id, snapshot_date, snapshot_month, credit_history_age)
FROM silver_financials AS records JOIN month_starts ON snapshot_month <= month_start
WHERE customer_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
