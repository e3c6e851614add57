-- The fill medians as known at each month start and over the whole table.
-- uses: typed_attributes, typed_financials, month_starts
WITH numbers AS (
    SELECT 'age' AS column_name, age AS value, snapshot_date AS row_date FROM typed_attributes
    UNION ALL SELECT 'num_bank_accounts', nullif(num_bank_accounts, -1), snapshot_date FROM typed_financials
    UNION ALL SELECT 'num_of_loan', nullif(num_of_loan, -100), snapshot_date FROM typed_financials
    UNION ALL SELECT 'num_of_delayed_payment', nullif(num_of_delayed_payment, -3), snapshot_date FROM typed_financials
    UNION ALL SELECT 'delay_from_due_date', delay_from_due_date, snapshot_date FROM typed_financials
        WHERE delay_from_due_date NOT IN (-1, -2, -3, -4, -5)
),
cells AS (
    SELECT month_start, unnest(
        ['age', 'num_bank_accounts', 'num_of_loan', 'delay_from_due_date', 'num_of_delayed_payment']
    ) AS column_name
    FROM month_starts
)
SELECT
    column_name, month_start AS snapshot_date,
    count(value) FILTER (row_date <= month_start) AS value_count,
    median(value) FILTER (row_date <= month_start) AS known_median,
    median(value) AS table_median
FROM cells LEFT JOIN numbers USING (column_name)
GROUP BY ALL
