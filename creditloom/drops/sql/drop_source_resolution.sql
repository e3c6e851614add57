-- The file that feeds each source in each drop.
-- uses: delivered_lines
WITH files AS (
    SELECT
        file_path, regexp_replace(file_path, '/?[^/]*$', '') AS drop_path,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        (SELECT count(*) FROM delivered_lines WHERE file_path = csv_drops.file_path AND NOT is_header) AS record_count
    FROM csv_drops
),
wanted AS (SELECT DISTINCT drop_path, unnest(['lms', 'attributes', 'financials', 'clickstream']) AS source FROM files)
SELECT
    wanted.drop_path, source,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN file_name = 'financial.csv' THEN 'alternate' ELSE 'found' END
        AS status,
    file_path, record_count
FROM wanted LEFT JOIN files ON files.drop_path = wanted.drop_path
    AND (file_name = source || '.csv' OR (source = 'financials' AND file_name = 'financial.csv'))
QUALIFY row_number() OVER (PARTITION BY wanted.drop_path, source ORDER BY file_name = 'financial.csv') = 1
