-- The streamed windows end equal to those over all postings.
-- uses: trailing_payments
SELECT * FROM trailing_payments
