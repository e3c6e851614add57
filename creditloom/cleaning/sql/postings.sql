-- The distinct ledger rows, typed, each with the number of its copies.
SELECT
    loan_id, customer_id, @read_date(loan_start_date) AS loan_start_date, tenure, installment_num,
    @finite(loan_amt) AS loan_amt, @finite(due_amt) AS due_amt, @finite(paid_amt) AS paid_amt,
    @finite(overdue_amt) AS overdue_amt, @finite(balance) AS balance,
    @read_date(snapshot_date) AS post_date, copies
FROM (SELECT *, count(*) AS copies FROM loan_ledger GROUP BY ALL)
