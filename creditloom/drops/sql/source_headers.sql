-- Every source file with its normalised header names.
-- uses: delivered_lines
SELECT
    file_path,
    replace(regexp_extract(file_path, '(\w+)\.csv$', 1) || '.', 'financial.', 'financials.')[:-2] AS source,
    coalesce(list_transform(fields, lambda heading: lower(@trimmed(heading))), []) AS names,
    len(names) > 0 AND len(names) = list_unique(names) AS is_readable
FROM csv_drops LEFT JOIN (FROM delivered_lines WHERE is_header) USING (file_path)
WHERE regexp_matches(file_path, '(^|/)(lms|attributes|financials?|clickstream)\.csv$')
