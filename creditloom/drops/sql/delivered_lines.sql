-- The non-empty lines of all delivered files; the first of each file is its header.
SELECT *, @csv_fields(line_text) AS fields, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
FROM (
    SELECT file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (
        SELECT file_path, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM csv_drops
    )
)
WHERE line_text <> ''
