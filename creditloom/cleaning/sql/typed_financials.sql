-- All financial rows with ids, numbers and dates read, but nothing replaced.
SELECT * REPLACE (
    @trimmed(customer_id) AS customer_id,
    @loose_number(annual_income) AS annual_income,
    @loose_number(monthly_inhand_salary) AS monthly_inhand_salary,
    @loose_number(num_bank_accounts) AS num_bank_accounts,
    @loose_number(num_credit_card) AS num_credit_card,
    @loose_number(interest_rate) AS interest_rate,
    @loose_number(num_of_loan) AS num_of_loan,
    @loose_number(delay_from_due_date) AS delay_from_due_date,
    @loose_number(num_of_delayed_payment) AS num_of_delayed_payment,
    @loose_number(changed_credit_limit) AS changed_credit_limit,
    @loose_number(num_credit_inquiries) AS num_credit_inquiries,
    @loose_number(outstanding_debt) AS outstanding_debt,
    @loose_number(credit_utilization_ratio) AS credit_utilization_ratio,
    @loose_number(total_emi_per_month) AS total_emi_per_month,
    @loose_number(amount_invested_monthly) AS amount_invested_monthly,
    @loose_number(monthly_balance) AS monthly_balance,
    @read_date(snapshot_date) AS snapshot_date
)
FROM customer_financials
