-- The correlation of every two inputs over the training rows that have both.
-- uses: profile_values
SELECT
    feature_a, feature_b, count(*) FILTER (is_paired) AS pair_count,
    CASE WHEN least(count(DISTINCT a) FILTER (is_paired), count(DISTINCT b) FILTER (is_paired)) > 1
        THEN corr(a, b) FILTER (is_paired)
    END AS correlation
FROM (
    SELECT
        one.feature AS feature_a, other.feature AS feature_b, one.value AS a, other.value AS b,
        one.is_training AND a IS NOT NULL AND b IS NOT NULL AS is_paired
    FROM profile_values AS one JOIN profile_values AS other USING (loan_id, snapshot_date)
    WHERE one.is_input AND other.is_input AND one.feature < other.feature
)
GROUP BY ALL
