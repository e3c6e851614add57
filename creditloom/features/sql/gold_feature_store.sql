-- Every loan at every month start with all its features.
-- uses: loan_latest_posting, last_known_attributes, last_known_financials, click_median_profile
-- uses: ledger_window_features
SELECT
    loans.*, age, occupation,
    finances.* EXCLUDE (customer_id, snapshot_date, record_date),
    coalesce(COLUMNS('^fe_|^has_clickstream_data$'), 0),
    payments.* EXCLUDE (loan_id, snapshot_date),
    total_emi_per_month / nullif(nullif(monthly_inhand_salary, 0) + 1e-6, 0) AS emi_to_income,
    outstanding_debt / nullif(nullif(monthly_balance, 0) + 1e-6, 0) AS debt_to_balance,
    num_of_delayed_payment / nullif(nullif(num_of_loan, 0) + 1e-6, 0) AS delay_ratio
FROM loan_latest_posting AS loans
LEFT JOIN last_known_attributes USING (customer_id, snapshot_date)
LEFT JOIN last_known_financials AS finances USING (customer_id, snapshot_date)
LEFT JOIN click_median_profile USING (customer_id, snapshot_date)
LEFT JOIN ledger_window_features AS payments USING (loan_id, snapshot_date)
