-- Labels from the six months after each month start alone.
-- uses: postings, month_starts
SELECT
    loan_id, month_start AS snapshot_date,
    max(if(overdue_amt > 0, 1, 0)) AS overdue_flag,
    max(if(installment_num = tenure AND balance > 0, 1, 0)) AS leftover_flag,
    greatest(overdue_flag, leftover_flag) AS label_default,
    min(post_date) FILTER (overdue_amt > 0 OR (installment_num = tenure AND balance > 0)) AS first_bad_date
FROM postings JOIN month_starts ON post_date > month_start AND post_date <= month_start + INTERVAL 6 MONTH
WHERE loan_id IS NOT NULL
GROUP BY loan_id, month_start
