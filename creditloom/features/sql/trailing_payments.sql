-- Payment behaviour in each non-empty trailing window of three and six months.
-- uses: postings, month_starts
SELECT
    loan_id, month_start AS snapshot_date, window_months,
    count(*) FILTER (overdue_amt > 0) AS num_overdue,
    max(overdue_amt) AS max_overdue,
    coalesce(sum(due_amt), 0) AS sum_due,
    coalesce(sum(paid_amt), 0) AS sum_paid,
    sum_paid / nullif(sum_due, 0) AS paid_to_due
FROM postings
JOIN (SELECT month_start, unnest([3, 6]) AS window_months FROM month_starts)
    ON post_date > month_start - to_months(window_months) AND post_date <= month_start
WHERE loan_id IS NOT NULL
GROUP BY loan_id, month_start, window_months
