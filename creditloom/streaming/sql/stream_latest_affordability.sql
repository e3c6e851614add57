-- The ratios of each customer's latest financial record.
-- uses: typed_financials
SELECT DISTINCT ON (customer_id)
    customer_id, snapshot_date AS record_date,
    total_emi_per_month / nullif(nullif(monthly_inhand_salary, 0) + 1e-6, 0) AS emi_to_income,
    outstanding_debt / nullif(nullif(monthly_balance, 0) + 1e-6, 0) AS debt_to_balance
FROM typed_financials
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY ALL DESC NULLS LAST
