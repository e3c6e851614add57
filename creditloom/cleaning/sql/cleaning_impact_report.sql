-- What cleaning finds in each numeric customer column.
WITH cells AS (
    SELECT 'attributes' AS source, 'age' AS column_name, age AS raw FROM customer_attributes
    UNION ALL
    SELECT 'financials', column_name, raw
    FROM customer_financials UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (
        customer_id, loan_types, credit_mix, payment_of_min_amount, payment_behaviour, credit_history_age, snapshot_date
    ))))
    UNION ALL
    SELECT 'clickstream', column_name, raw
    FROM clickstream UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^fe_')))
),
numbers AS (
    SELECT *, @strict_number(raw) AS exact, if(source = 'clickstream', exact, @loose_number(raw)) AS value FROM cells
)
SELECT
    source, column_name, count(*) AS row_count,
    count(*) FILTER (raw IS NULL) AS null_rows,
    count(*) FILTER (raw IS NOT NULL AND value IS NULL) AS unreadable_rows,
    count(*) FILTER (value IS NOT NULL AND value IS DISTINCT FROM exact) AS repaired_rows,
    count(*) FILTER (CASE column_name
        WHEN 'age' THEN value < 18 OR value > 74
        WHEN 'num_bank_accounts' THEN value = -1
        WHEN 'num_of_loan' THEN value = -100
        WHEN 'delay_from_due_date' THEN value IN (-1, -2, -3, -4, -5)
        WHEN 'num_of_delayed_payment' THEN value = -3
    END) AS rejected_rows
FROM numbers
GROUP BY ALL
