-- Each customer's median of every signal in the dated clickstream folders up to the last month.
-- uses: source_headers, source_records
WITH chosen AS (
    SELECT file_path, names
    FROM source_headers
    WHERE source = 'clickstream' AND is_readable AND DATE '2024-12-01'
        >= TRY_CAST(regexp_extract(file_path, '(?:^|/)snapshot_date=(\d{4}-\d\d-\d\d)/[^/]*$', 1) AS DATE)
),
readings AS (
    SELECT
        cells[list_position(names, 'customer_id')] AS visitor,
        feature, cells[list_position(names, feature)] AS reading
    FROM (
        SELECT *, unnest((SELECT list_distinct(flatten(list(names))) FROM chosen)) AS feature
        FROM source_records SEMI JOIN chosen USING (file_path)
        WHERE fault IS NULL
    )
    WHERE starts_with(feature, 'fe_')
)
SELECT
    @trimmed(visitor) AS customer_id, feature,
    count(@strict_number(reading)) AS value_count, median(@strict_number(reading)) AS median_value
FROM readings
WHERE visitor IS NOT NULL
GROUP BY ALL
