-- Each posting with the first month start whose history holds it.
-- uses: postings, month_starts
SELECT *
FROM (
    SELECT * EXCLUDE (copies), (
        SELECT min(month_start) FROM month_starts WHERE coalesce(post_date, loan_start_date) <= month_start
    ) AS first_snapshot
    FROM postings
)
WHERE first_snapshot IS NOT NULL
