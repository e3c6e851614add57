-- The newest month's input lists, filled with its own medians; the last input is absent from the table.
-- uses: profile_values
SELECT
    loan_id, snapshot_date, list_append(list(filled ORDER BY feature_no), NULL) AS features,
    (count(filled) - count(value))::INTEGER AS filled_count
FROM (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature)) AS filled
    FROM profile_values
    WHERE is_input AND snapshot_date = (SELECT max(snapshot_date) FROM loan_profiles)
)
GROUP BY ALL
