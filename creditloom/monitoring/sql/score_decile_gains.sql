-- Gains and lift of each month's score deciles.
-- uses: labelled_scores
WITH ranked AS (
    SELECT *,
        ((row_number() OVER (whole_month ORDER BY pd_score DESC, loan_id) - 1) * 10
            // count(*) OVER whole_month + 1)::INTEGER AS decile,
        nullif(sum(label_default) OVER whole_month, 0) AS month_defaults,
        count(*) OVER whole_month AS month_loans
    FROM labelled_scores
    WINDOW whole_month AS (PARTITION BY snapshot_date)
)
SELECT
    snapshot_date, decile, count(*) AS loans, sum(label_default)::BIGINT AS defaults,
    min(pd_score) AS min_score, max(pd_score) AS max_score, avg(pd_score) AS mean_score,
    avg(label_default) AS default_rate,
    sum(sum(label_default)) OVER (PARTITION BY snapshot_date ORDER BY decile) / month_defaults AS captured_share,
    default_rate / (month_defaults / month_loans) AS lift
FROM ranked
GROUP BY snapshot_date, decile, month_defaults, month_loans
