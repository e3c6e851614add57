-- Runs of overdue posting dates; the dates of one run have the same number of clean dates before them.
-- uses: postings
WITH days AS (
    SELECT loan_id, post_date, max(coalesce(overdue_amt, 0)) AS arrears
    FROM postings
    WHERE loan_id IS NOT NULL AND post_date IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        loan_id, min(post_date) AS start_date, max(post_date) AS end_date,
        count(*) AS posting_dates, max(arrears) AS peak_overdue
    FROM (SELECT *, count(*) FILTER (arrears <= 0) OVER (PARTITION BY loan_id ORDER BY post_date) AS clean FROM days)
    WHERE arrears > 0
    GROUP BY loan_id, clean
)
SELECT
    loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY start_date)::INTEGER AS spell_no,
    start_date, end_date, posting_dates, peak_overdue,
    (SELECT min(post_date) FROM days WHERE days.loan_id = runs.loan_id AND post_date > end_date) AS cured_date
FROM runs
