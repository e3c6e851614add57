-- The records of the readable source files, with their fault if they are malformed.
-- uses: source_headers, delivered_lines
SELECT
    file_path, source, names, line_no, line_text,
    list_transform(fields, lambda cell: @present(cell)) AS cells,
    CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) > len(names) THEN 'too_many_fields' END AS fault
FROM source_headers JOIN delivered_lines USING (file_path)
WHERE is_readable AND NOT is_header
