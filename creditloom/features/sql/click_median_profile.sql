-- Each customer's signal medians over all visits up to every month.
-- uses: silver_clickstream, month_starts
SELECT customer_id, month_start AS snapshot_date, median(COLUMNS('^fe_')), 1 AS has_clickstream_data
FROM silver_clickstream JOIN month_starts ON snapshot_month <= month_start
WHERE customer_id IS NOT NULL
GROUP BY customer_id, month_start
