-- Each customer's latest visible attributes at every month start.
-- uses: silver_attributes, month_starts
SELECT customer_id, month_start AS snapshot_date, records.snapshot_date AS record_date, age, occupation
FROM silver_attributes AS records JOIN month_starts ON snapshot_month <= month_start
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, month_start ORDER BY record_date DESC, age DESC, occupation DESC
) = 1
