-- A stream of changes ends with the same winners as a batch of them.
-- uses: winning_changes
SELECT * FROM winning_changes
