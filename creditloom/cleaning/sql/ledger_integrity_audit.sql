-- The loans with faulty postings.
-- uses: postings
SELECT
    loan_id,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(DISTINCT post_date) FILTER (on_that_date > 1) AS conflicting_dates,
    count(*) FILTER (post_date IS NULL) AS undated_postings,
    if(max(installment_num) >= 0, max(installment_num)::BIGINT + 1, 0)
        - count(DISTINCT installment_num) FILTER (installment_num >= 0) AS missing_installments,
    count(*) FILTER (installment_num = tenure) > 0 AS has_final
FROM (SELECT *, count(*) OVER (PARTITION BY loan_id, post_date) AS on_that_date FROM postings)
WHERE loan_id IS NOT NULL
GROUP BY loan_id
HAVING repeated_rows + conflicting_dates + undated_postings + missing_installments > 0 OR NOT has_final
