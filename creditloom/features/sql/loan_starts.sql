-- Each loan's most frequent start date and greatest customer id.
-- uses: postings
SELECT loan_id, customer_id, loan_start_date AS start_date
FROM (SELECT loan_id, loan_start_date, count(*) AS votes FROM postings WHERE loan_start_date IS NOT NULL GROUP BY ALL)
JOIN (SELECT loan_id, max(customer_id) AS customer_id FROM postings GROUP BY ALL) USING (loan_id)
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY votes DESC, loan_start_date) = 1
