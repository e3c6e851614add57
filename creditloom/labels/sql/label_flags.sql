-- Which default rule fires for each labelled loan, month and horizon.
-- uses: postings, month_starts
SELECT
    horizon, loan_id, month_start AS snapshot_date,
    count(*) FILTER (post_date > month_start AND post_date <= month_start + to_months(horizon) AND overdue_amt > 0) > 0
        AS overdue,
    count(*) FILTER (installment_num = tenure AND balance > 0) > 0 AS leftover
FROM postings
JOIN (SELECT month_start, unnest([3, 6, 9, 12]) AS horizon FROM month_starts)
    ON installment_num = tenure OR (post_date > month_start AND post_date <= month_start + to_months(horizon))
WHERE loan_id IS NOT NULL
GROUP BY ALL
