-- The labelled rows as gap-filled input lists.
-- uses: profile_values
WITH vectors AS (
    SELECT loan_id, snapshot_date, is_training, label_default, list(filled ORDER BY feature_no) AS features
    FROM (
        SELECT *, coalesce(value, median(value) FILTER (is_training) OVER (PARTITION BY feature)) AS filled
        FROM profile_values
        WHERE is_input AND label_default IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    loan_id, snapshot_date, if(is_training, 'train', 'validation') AS split, label_default,
    CASE WHEN is_training
        THEN count(*) OVER (PARTITION BY is_training) / (2 * count(*) OVER (PARTITION BY is_training, label_default))
    END AS class_weight,
    features
FROM vectors
