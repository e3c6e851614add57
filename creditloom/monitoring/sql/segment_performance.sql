-- Performance within each month and segment.
-- uses: labelled_scores
WITH members AS (
    SELECT
        snapshot_date, pd_score, label_default,
        unnest(['occupation', 'credit_mix', 'has_clickstream_data']) AS segment_column,
        unnest([occupation, credit_mix, has_clickstream_data::VARCHAR]) AS segment
    FROM labelled_scores LEFT JOIN loan_profiles USING (loan_id, snapshot_date)
)
SELECT * EXCLUDE (bad_scores, good_scores), @pair_auc(bad_scores) AS auc
FROM (
    SELECT
        snapshot_date, segment_column, coalesce(segment, '(none)') AS segment_value,
        count(*) AS loans, avg(label_default) AS default_rate, avg(pd_score) AS mean_score,
        list(pd_score) FILTER (label_default = 1) AS bad_scores,
        list(pd_score) FILTER (label_default = 0) AS good_scores
    FROM members
    GROUP BY ALL
)
