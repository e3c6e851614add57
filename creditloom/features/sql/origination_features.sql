-- What was known of each loan's borrower on its start day.
-- uses: loan_starts, typed_financials, typed_clicks
WITH finances AS (
    SELECT DISTINCT ON (loan_id) loan_id, snapshot_date AS record_date, outstanding_debt, annual_income
    FROM loan_starts JOIN typed_financials USING (customer_id)
    WHERE snapshot_date <= start_date
    ORDER BY ALL DESC NULLS LAST
),
visits AS (
    SELECT loan_id, count(*) AS click_rows, avg(COLUMNS('^fe_'))
    FROM loan_starts JOIN typed_clicks USING (customer_id)
    WHERE snapshot_date > start_date - INTERVAL 6 MONTH AND snapshot_date <= start_date
    GROUP BY loan_id
)
SELECT
    loan_id, customer_id, start_date, record_date, outstanding_debt, annual_income,
    coalesce(click_rows, 0) AS click_rows, list_value(*COLUMNS('^fe_')) AS fe_means
FROM loan_starts LEFT JOIN finances USING (loan_id) LEFT JOIN visits USING (loan_id)
