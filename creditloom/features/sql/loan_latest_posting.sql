-- Each loan's latest posting at every month start; an undated one ranks last in time.
-- uses: postings, month_starts
SELECT loan_id, month_start AS snapshot_date, postings.* EXCLUDE (loan_id, copies)
FROM postings JOIN month_starts ON coalesce(post_date, loan_start_date) <= month_start
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id, month_start
    ORDER BY post_date DESC NULLS FIRST, customer_id DESC, loan_start_date DESC, tenure DESC, installment_num DESC,
        loan_amt DESC, due_amt DESC, paid_amt DESC, overdue_amt DESC, balance DESC
) = 1
