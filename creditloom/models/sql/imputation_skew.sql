-- Each month's medians against the training medians.
-- uses: profile_values
SELECT *, if(abs(batch_median - train_median) < 1e-6, 0, batch_median - train_median) AS median_gap
FROM (
    SELECT snapshot_date, feature, count(*) - count(value) AS null_rows, median(value) AS batch_median
    FROM profile_values
    WHERE is_input
    GROUP BY ALL
)
LEFT JOIN (SELECT feature, median(value) AS train_median FROM profile_values WHERE is_training GROUP BY ALL)
    USING (feature)
