-- Each loan's latest dated posting at every month start.
-- uses: postings, month_starts
SELECT month_start AS snapshot_date, postings.*
FROM postings JOIN month_starts ON post_date <= month_start
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id, month_start
    ORDER BY post_date DESC, customer_id DESC, loan_start_date DESC, tenure DESC, installment_num DESC,
        loan_amt DESC, due_amt DESC, paid_amt DESC, overdue_amt DESC, balance DESC
) = 1
