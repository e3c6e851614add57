-- Each customer's attributes as versions.
-- uses: silver_attributes
WITH daily AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) customer_id, snapshot_date, age, occupation
    FROM silver_attributes
    WHERE customer_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
),
changes AS (
    FROM daily
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY snapshot_date)
    QUALIFY age IS DISTINCT FROM lag(age) OVER in_time OR occupation IS DISTINCT FROM lag(occupation) OVER in_time
)
SELECT
    customer_id, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to, age, occupation
FROM changes
