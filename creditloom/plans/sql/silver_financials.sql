-- The cleaned financial records of the default months.
-- uses: typed_financials
WITH without_codes AS (
    SELECT * REPLACE (
        nullif(num_bank_accounts, -1) AS num_bank_accounts,
        nullif(num_of_loan, -100) AS num_of_loan,
        if(delay_from_due_date IN (-1, -2, -3, -4, -5), NULL, delay_from_due_date) AS delay_from_due_date,
        nullif(num_of_delayed_payment, -3) AS num_of_delayed_payment
    )
    FROM typed_financials
)
SELECT
    * EXCLUDE (snapshot_date) REPLACE (
        coalesce(num_bank_accounts, median(num_bank_accounts) OVER ()) AS num_bank_accounts,
        coalesce(num_of_loan, median(num_of_loan) OVER ()) AS num_of_loan,
        coalesce(delay_from_due_date, median(delay_from_due_date) OVER ()) AS delay_from_due_date,
        coalesce(num_of_delayed_payment, median(num_of_delayed_payment) OVER ()) AS num_of_delayed_payment,
        coalesce(nullif(credit_mix, '_'), 'Unknown') AS credit_mix,
        if(payment_of_min_amount IN ('NM', 'nm'), 'No', coalesce(payment_of_min_amount, 'Unknown'))
            AS payment_of_min_amount,
        coalesce(nullif(payment_behaviour, '!@9#%8'), 'Unknown') AS payment_behaviour
    ),
    TRY_CAST(
        ('0' || regexp_extract(credit_history_age, '(?i)(\d+)[\t-\r\x{85}\p{Z}]*year', 1))::DOUBLE * 12
        + ('0' || regexp_extract(credit_history_age, '(?i)(\d+)[\t-\r\x{85}\p{Z}]*month', 1))::DOUBLE
        AS INTEGER
    ) AS credit_history_months,
    snapshot_date,
    date_trunc('month', snapshot_date)::DATE AS snapshot_month
FROM without_codes
QUALIFY snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
