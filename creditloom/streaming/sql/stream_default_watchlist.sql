-- The loans with a sign of default.
-- uses: postings
SELECT
    loan_id,
    min(post_date) FILTER (overdue_amt > 0 OR (installment_num = tenure AND balance > 0)) AS first_bad_date,
    count(*) FILTER (installment_num = tenure AND balance > 0) > 0 AS has_leftover,
    max(coalesce(overdue_amt, 0)) AS peak_overdue,
    max(post_date) AS last_post_date,
    last(coalesce(overdue_amt, 0) ORDER BY post_date, coalesce(overdue_amt, 0)) AS overdue_now
FROM postings
WHERE loan_id IS NOT NULL AND post_date IS NOT NULL
GROUP BY loan_id
HAVING first_bad_date IS NOT NULL
