-- The postings with their month.
-- uses: postings
SELECT * EXCLUDE (copies), date_trunc('month', post_date)::DATE AS post_month FROM postings
