-- Each loan's last state and trailing payment behaviour at every month start.
-- uses: latest_dated_posting, trailing_payments
SELECT
    loan_id, snapshot_date, installment_num AS inst_num_last, tenure AS tenure_last, balance AS balance_last,
    overdue_amt AS overdue_last, due_amt AS due_last, paid_amt AS paid_last, loan_amt AS loan_amt_last,
    if(tenure < installment_num, 0, tenure::BIGINT - installment_num) AS remaining_tenor,
    six.num_overdue AS num_overdue_6m, six.max_overdue AS max_overdue_6m, six.sum_due AS sum_due_6m,
    six.sum_paid AS sum_paid_6m, six.paid_to_due AS paid_to_due_6m,
    three.num_overdue AS num_overdue_3m, three.max_overdue AS max_overdue_3m, three.sum_due AS sum_due_3m,
    three.sum_paid AS sum_paid_3m, three.paid_to_due AS paid_to_due_3m
FROM latest_dated_posting
LEFT JOIN (FROM trailing_payments WHERE window_months = 6) AS six USING (loan_id, snapshot_date)
LEFT JOIN (FROM trailing_payments WHERE window_months = 3) AS three USING (loan_id, snapshot_date)
