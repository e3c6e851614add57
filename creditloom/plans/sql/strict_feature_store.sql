-- Every loan at every month start, described only by customer records dated on or before that day.
-- uses: loan_latest_posting, silver_attributes, silver_financials, silver_clickstream
-- uses: ledger_window_features, month_starts
WITH attributes AS (
    SELECT customer_id, month_start AS snapshot_date, age, occupation
    FROM silver_attributes AS records JOIN month_starts ON records.snapshot_date <= month_start
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month_start ORDER BY records.snapshot_date DESC, age DESC, occupation DESC
    ) = 1
), listed_finances AS (
    SELECT *, [
        annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
        delay_from_due_date, num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, outstanding_debt,
        credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance
    ] AS financial_numbers
    FROM silver_financials
), finances AS (
    SELECT records.* REPLACE (month_start AS snapshot_date)
    FROM listed_finances AS records JOIN month_starts ON records.snapshot_date <= month_start
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month_start
        ORDER BY records.snapshot_date DESC, [coalesce(x, '-inf'::DOUBLE) FOR x IN financial_numbers] DESC,
            loan_types DESC, credit_mix DESC, payment_of_min_amount DESC, payment_behaviour DESC,
            credit_history_months DESC
    ) = 1
), clicks AS (
    SELECT customer_id, month_start AS snapshot_date, median(COLUMNS('^fe_')), 1 AS visited
    FROM silver_clickstream AS visits JOIN month_starts ON visits.snapshot_date <= month_start
    GROUP BY customer_id, month_start
)
SELECT
    loans.*, age, occupation,
    list_resize(coalesce(financial_numbers, []), 15) AS financial_numbers,
    loan_types, credit_mix, payment_of_min_amount, payment_behaviour, credit_history_months,
    [coalesce(x, 0) FOR x IN list_value(*COLUMNS('^fe_'))] AS signals,
    coalesce(visited, 0) AS has_clickstream_data,
    list_value(*COLUMNS('_last$|_tenor$|_[36]m$'))::DOUBLE[] AS window_features,
    total_emi_per_month / nullif(nullif(monthly_inhand_salary, 0) + 1e-6, 0) AS emi_to_income,
    outstanding_debt / nullif(nullif(monthly_balance, 0) + 1e-6, 0) AS debt_to_balance,
    num_of_delayed_payment / nullif(nullif(num_of_loan, 0) + 1e-6, 0) AS delay_ratio
FROM loan_latest_posting AS loans
LEFT JOIN attributes USING (customer_id, snapshot_date)
LEFT JOIN finances USING (customer_id, snapshot_date)
LEFT JOIN clicks USING (customer_id, snapshot_date)
LEFT JOIN ledger_window_features USING (loan_id, snapshot_date)
