-- The sound records of the attribute files, by column name.
-- uses: source_records
SELECT
    file_path, line_no,
    cells[list_position(names, 'customer_id')] AS customer_id,
    cells[list_position(names, 'age')] AS age,
    cells[list_position(names, 'occupation')] AS occupation,
    cells[list_position(names, 'snapshot_date')] AS snapshot_date
FROM source_records
WHERE source = 'attributes' AND fault IS NULL
