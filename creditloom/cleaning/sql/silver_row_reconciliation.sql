-- The fate of every raw row.
-- uses: postings, customer_rows
SELECT source, outcome, count(*) AS row_count
FROM (
    SELECT 'lms' AS source, CASE
        WHEN copy_no > 0 THEN 'repeat'
        WHEN coalesce(post_date, loan_start_date) IS NULL THEN 'no_date'
        WHEN coalesce(post_date, loan_start_date) > DATE '2024-12-01' THEN 'after_end'
        ELSE 'kept'
    END AS outcome
    FROM (SELECT *, unnest(range(copies)) AS copy_no FROM postings)
    UNION ALL
    SELECT source, CASE
        WHEN row_date IS NULL THEN 'no_date'
        WHEN row_date < DATE '2023-01-01' THEN 'before_start'
        WHEN row_date > DATE '2024-12-31' THEN 'after_end'
        ELSE 'kept'
    END
    FROM customer_rows
)
GROUP BY ALL
