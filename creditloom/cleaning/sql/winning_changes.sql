-- The newest change to each loan and posting date.
SELECT * EXCLUDE (received_at)
FROM (
    SELECT
        loan_id, customer_id, @read_date(loan_start_date) AS loan_start_date, tenure, installment_num,
        @finite(loan_amt) AS loan_amt, @finite(due_amt) AS due_amt, @finite(paid_amt) AS paid_amt,
        @finite(overdue_amt) AS overdue_amt, @finite(balance) AS balance,
        @read_date(snapshot_date) AS post_date, change_id, received_at
    FROM ledger_changes
)
WHERE loan_id IS NOT NULL AND post_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id, post_date ORDER BY received_at DESC, change_id DESC) = 1
