-- The moves between score bands from each scored month to the next.
-- uses: scored_loans
WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM past_scores)
    QUALIFY earlier IS NOT NULL
),
bands AS (
    SELECT *, 1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda band_limit: pd_score >= band_limit::DOUBLE)) AS band
    FROM scored_loans
    WHERE pd_score IS NOT NULL
),
moves AS (
    SELECT
        later AS snapshot_date, earlier AS previous_snapshot,
        max(if(bands.snapshot_date = earlier, band, 0))::INTEGER AS from_band,
        max(if(bands.snapshot_date = later, band, 0))::INTEGER AS to_band
    FROM steps JOIN bands ON bands.snapshot_date IN (earlier, later)
    GROUP BY later, earlier, loan_id
)
SELECT *, count(*) AS loans, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_band) AS share
FROM moves
GROUP BY snapshot_date, previous_snapshot, from_band, to_band
