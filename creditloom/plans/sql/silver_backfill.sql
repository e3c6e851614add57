-- The rows and customers of each Silver table and month.
-- uses: customer_rows, postings, month_starts
SELECT
    source AS table_name, month_start AS snapshot_month,
    count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM customer_rows JOIN month_starts ON row_date BETWEEN month_start AND last_day(month_start)
GROUP BY ALL
UNION ALL
SELECT 'loan_daily', month_start, count(*), count(DISTINCT customer_id)
FROM postings JOIN month_starts ON coalesce(post_date, loan_start_date) <= month_start
GROUP BY ALL
