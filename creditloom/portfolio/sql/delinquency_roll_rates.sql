-- How loans move between states from one month start to the next.
-- uses: latest_dated_posting
WITH states AS (
    SELECT loan_id, snapshot_date,
        CASE WHEN overdue_amt > 0 THEN 'overdue' WHEN balance <= 0 THEN 'paid_off' ELSE 'current' END AS state
    FROM latest_dated_posting
)
SELECT
    later.snapshot_date, earlier.state AS from_state, later.state AS to_state, count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot_date, earlier.state) AS roll_rate
FROM states AS earlier
JOIN states AS later
    ON later.loan_id = earlier.loan_id AND later.snapshot_date = earlier.snapshot_date + INTERVAL 1 MONTH
GROUP BY later.snapshot_date, earlier.state, later.state
