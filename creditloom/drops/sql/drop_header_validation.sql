-- The missing and repeated columns of each source file.
-- uses: source_headers
SELECT
    file_path, source, len(names)::INTEGER AS column_count,
    list_filter(CASE source
        WHEN 'lms' THEN ['balance', 'installment_num', 'loan_id', 'overdue_amt', 'snapshot_date', 'tenure']
        WHEN 'attributes' THEN []
        ELSE ['customer_id', 'snapshot_date']
    END, lambda required: NOT list_contains(names, required)) AS missing_columns,
    list_sort(list_distinct(
        list_filter(names, lambda heading: len(list_filter(names, lambda other: other = heading)) > 1)
    )) AS repeated_columns,
    column_count > 0 AND len(missing_columns) = 0 AND len(repeated_columns) = 0 AS is_valid
FROM source_headers
