-- The malformed records.
-- uses: source_records
SELECT file_path, line_no, fault AS reason, line_text FROM source_records WHERE fault IS NOT NULL
