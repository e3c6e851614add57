-- The share of each start month's loans that have been overdue after 0 to 24 months.
-- uses: loan_starts, postings
WITH loan_ages AS (
    SELECT loan_id, date_trunc('month', start_date)::DATE AS vintage, unnest(range(25))::INTEGER AS months_on_book
    FROM loan_starts
)
SELECT
    vintage, months_on_book, count(DISTINCT loan_id) AS loans,
    count(DISTINCT loan_id) FILTER (overdue_amt > 0 AND post_date < vintage + to_months(months_on_book + 1))
        AS overdue_loans,
    overdue_loans / loans AS overdue_rate
FROM loan_ages JOIN postings USING (loan_id)
GROUP BY vintage, months_on_book
