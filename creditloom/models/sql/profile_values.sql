-- One row per numeric cell of the loan profiles, with its label and its side of the time split.
WITH numbers AS (
    SELECT loan_id, snapshot_date, COLUMNS(* EXCLUDE (
        loan_id, snapshot_date, customer_id, loan_start_date, occupation, credit_mix, payment_of_min_amount,
        payment_behaviour
    ))::DOUBLE
    FROM loan_profiles
)
SELECT
    loan_id, snapshot_date, feature, @finite(cell) AS value, label_default,
    list_position((SELECT list(column_name) FROM (DESCRIBE loan_profiles)), feature) AS feature_no,
    feature NOT IN ('paid_amt', 'overdue_amt', 'balance', 'delay_from_due_date', 'outstanding_debt') AS is_input,
    label_default IS NOT NULL AND snapshot_date < (
        SELECT max(snapshot_date) FROM loan_profiles JOIN loan_outcomes USING (loan_id, snapshot_date)
    ) AS is_training
FROM numbers UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (loan_id, snapshot_date))))
LEFT JOIN loan_outcomes USING (loan_id, snapshot_date)
