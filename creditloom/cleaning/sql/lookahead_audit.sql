-- The customer rows that are visible at a month start although dated after it.
-- uses: customer_rows, month_starts
WITH customers AS (
    SELECT source, month_start, customer_id, count(*) AS visible, count(*) FILTER (row_date > month_start) AS ahead
    FROM customer_rows JOIN month_starts ON row_date BETWEEN DATE '2023-01-01' AND last_day(month_start)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    source, month_start AS snapshot_date,
    count(customer_id) AS visible_customers,
    count(*) FILTER (ahead > 0) AS ahead_customers,
    count(*) FILTER (ahead = visible) AS ahead_only_customers,
    coalesce(sum(ahead), 0)::BIGINT AS ahead_rows
FROM (SELECT unnest(['attributes', 'financials', 'clickstream']) AS source, month_start FROM month_starts)
LEFT JOIN customers USING (source, month_start)
GROUP BY ALL
