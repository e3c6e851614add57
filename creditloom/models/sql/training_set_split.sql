-- The size and the side of the split of each month.
SELECT
    snapshot_date,
    CASE
        WHEN joined_rows = 0 THEN 'unused'
        WHEN snapshot_date = max(snapshot_date) FILTER (joined_rows > 0) OVER () THEN 'validation'
        ELSE 'train'
    END AS split,
    feature_rows, label_rows, joined_rows, positives, positives / nullif(joined_rows, 0) AS default_rate
FROM (
    SELECT
        snapshot_date, count(loan_profiles.loan_id) AS feature_rows, count(label_default) AS label_rows,
        count(loan_profiles.loan_id) FILTER (label_default IS NOT NULL) AS joined_rows,
        count(loan_profiles.loan_id) FILTER (label_default = 1) AS positives
    FROM loan_profiles FULL JOIN loan_outcomes USING (loan_id, snapshot_date)
    GROUP BY ALL
)
