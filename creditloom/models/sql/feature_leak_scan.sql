-- The AUC of each numeric column in the training rows: each default wins against the smaller non-defaults.
-- uses: profile_values
WITH compared AS (
    SELECT *,
        count(*) FILTER (label_default = 0) OVER (PARTITION BY feature ORDER BY value) AS not_greater,
        count(*) FILTER (label_default = 0) OVER (PARTITION BY feature, value) AS equal,
        count(*) FILTER (label_default = 0) OVER (PARTITION BY feature) AS negatives
    FROM profile_values
    WHERE is_training AND value IS NOT NULL
)
SELECT
    feature, count(value) AS value_count,
    avg((not_greater - equal / 2) / nullif(negatives, 0)) FILTER (label_default = 1) AS auc,
    greatest(auc, 1 - auc) AS strength, NOT is_input AS is_excluded
FROM (SELECT DISTINCT feature, is_input FROM profile_values) LEFT JOIN compared USING (feature, is_input)
GROUP BY feature, is_input
