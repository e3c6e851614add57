-- The rows that have both a score and a label.
-- uses: scored_loans
SELECT * FROM scored_loans WHERE pd_score IS NOT NULL AND label_default IS NOT NULL
