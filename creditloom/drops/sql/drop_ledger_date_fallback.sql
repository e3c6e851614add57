-- The date of each sound ledger record, and the column it came from.
-- uses: source_records
SELECT file_path, line_no, loan_id, date_column, @read_date(date_text) AS post_date
FROM (
    SELECT
        file_path, line_no, cells[list_position(names, 'loan_id')] AS loan_id,
        if('snapshot_date' IN names, 'snapshot_date', list_filter(names, lambda heading: heading LIKE '%date%')[1])
            AS date_column,
        cells[list_position(names, date_column)] AS date_text
    FROM source_records
    WHERE source = 'lms' AND fault IS NULL
)
