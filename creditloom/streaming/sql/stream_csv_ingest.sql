-- What ingesting all delivered files stores and sets aside.
-- uses: source_headers, source_records
SELECT
    source,
    count(DISTINCT file_path) AS files,
    count(*) FILTER (NOT is_readable) AS unreadable_files,
    count(fault) AS malformed_records,
    count(line_no) FILTER (fault IS NULL) AS stored_rows,
    count(line_no) FILTER (fault IS NULL AND cells[list_position(names, 'customer_id')] IS NULL) AS null_customer_rows
FROM source_headers LEFT JOIN source_records USING (file_path, source, names)
GROUP BY ALL
