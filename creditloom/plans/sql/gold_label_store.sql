-- The label of each loan and month, with a six-month horizon.
-- uses: label_flags
SELECT loan_id, snapshot_date, (overdue OR leftover)::INTEGER AS label_default FROM label_flags WHERE horizon = 6
