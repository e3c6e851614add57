-- The cleaned attributes of the default months.
-- uses: typed_attributes
SELECT
    customer_id,
    if(age BETWEEN 18 AND 74, age, (SELECT median(age) FROM typed_attributes)) AS age,
    if(occupation NOT IN ('', '_'), occupation, 'Unknown') AS occupation,
    snapshot_date,
    date_trunc('month', snapshot_date)::DATE AS snapshot_month
FROM typed_attributes
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
