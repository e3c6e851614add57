-- Each customer's visits and signal means per month.
-- uses: silver_clickstream
SELECT customer_id, snapshot_month, click_rows, last_date, list_value(*COLUMNS('^fe_')) AS fe_means
FROM (
    SELECT customer_id, snapshot_month, count(*) AS click_rows, max(snapshot_date) AS last_date, avg(COLUMNS('^fe_'))
    FROM silver_clickstream
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, snapshot_month
)
