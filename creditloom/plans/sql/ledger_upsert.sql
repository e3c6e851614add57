-- The ledger after the winning changes have been merged.
-- uses: postings, winning_changes
SELECT * EXCLUDE (copies), 'kept' AS action, NULL::BIGINT AS change_id
FROM postings ANTI JOIN winning_changes USING (loan_id, post_date)
UNION ALL
SELECT * EXCLUDE (change_id), 'updated', change_id FROM winning_changes SEMI JOIN postings USING (loan_id, post_date)
UNION ALL
SELECT * EXCLUDE (change_id), 'inserted', change_id FROM winning_changes ANTI JOIN postings USING (loan_id, post_date)
