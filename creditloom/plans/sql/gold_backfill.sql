-- The size and feature coverage of each Gold month.
-- uses: loan_latest_posting, customer_rows, gold_label_store, month_starts
WITH coverage AS (
    SELECT DISTINCT loan_id, snapshot_date, source
    FROM loan_latest_posting JOIN customer_rows USING (customer_id)
    WHERE row_date BETWEEN DATE '2023-01-01' AND last_day(snapshot_date)
)
SELECT
    month_start AS snapshot_date,
    (SELECT count(*) FROM loan_latest_posting WHERE snapshot_date = month_start) AS feature_rows,
    (SELECT count(*) FROM coverage WHERE snapshot_date = month_start AND source = 'attributes') AS with_attributes,
    (SELECT count(*) FROM coverage WHERE snapshot_date = month_start AND source = 'financials') AS with_financials,
    (SELECT count(*) FROM coverage WHERE snapshot_date = month_start AND source = 'clickstream') AS with_clicks,
    (SELECT count(*) FROM gold_label_store WHERE snapshot_date = month_start) AS label_rows,
    (SELECT count(*) FROM gold_label_store WHERE snapshot_date = month_start AND label_default = 1) AS default_rows
FROM month_starts
