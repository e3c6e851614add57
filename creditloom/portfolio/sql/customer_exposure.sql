-- Each borrower's open loans at every month start.
-- uses: latest_dated_posting
SELECT
    customer_id, snapshot_date, count(*) AS open_loans, count(*) FILTER (overdue_amt > 0) AS overdue_loans,
    sum(balance) AS total_balance, coalesce(sum(overdue_amt) FILTER (overdue_amt > 0), 0) AS total_overdue,
    sum(balance) / sum(sum(balance)) OVER (PARTITION BY snapshot_date) AS book_share
FROM latest_dated_posting
WHERE balance > 0 AND customer_id IS NOT NULL
GROUP BY customer_id, snapshot_date
