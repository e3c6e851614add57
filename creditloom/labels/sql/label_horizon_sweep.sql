-- Default counts and rates per horizon and month.
-- uses: label_flags, month_starts
SELECT
    horizon, snapshot_date,
    count(loan_id) AS labelled_loans,
    count(*) FILTER (overdue) AS overdue_loans,
    count(*) FILTER (leftover) AS leftover_loans,
    count(*) FILTER (overdue OR leftover) AS default_loans,
    default_loans / nullif(labelled_loans, 0) AS default_rate
FROM (SELECT unnest([3, 6, 9, 12]) AS horizon, month_start AS snapshot_date FROM month_starts)
LEFT JOIN label_flags USING (horizon, snapshot_date)
GROUP BY horizon, snapshot_date
