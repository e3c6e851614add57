-- Each month's PSI against the month before, with 5, 10, 20 and 50 bins.
WITH months AS (
    SELECT snapshot_date, coalesce(list(pd_score ORDER BY pd_score) FILTER (isfinite(pd_score)), []) AS scores
    FROM past_scores GROUP BY snapshot_date
), neighbours AS (
    SELECT *, lag(snapshot_date) OVER in_order AS reference_snapshot, lag(scores) OVER in_order AS earlier
    FROM months WINDOW in_order AS (ORDER BY snapshot_date)
    QUALIFY reference_snapshot IS NOT NULL
), cuts AS (
    SELECT DISTINCT snapshot_date, bin_count, round(low + (high - low) * (place % 1), 12) AS cut
    FROM (
        SELECT snapshot_date, bin_count, step * (len(earlier) - 1) / bin_count AS place,
            earlier[floor(place)::BIGINT + 1] AS low, earlier[ceil(place)::BIGINT + 1] AS high
        FROM neighbours, unnest([5, 10, 20, 50]) AS counts(bin_count), range(51) AS steps(step)
        WHERE step <= bin_count AND len(earlier) > 0
    )
), bins AS (
    SELECT *, lead(cut) OVER (same ORDER BY cut) AS upper, max(cut) OVER same AS top, count(*) OVER same AS cut_count
    FROM cuts WINDOW same AS (PARTITION BY snapshot_date, bin_count)
), sizes AS (
    SELECT snapshot_date, bin_count, cut_count,
        len([x FOR x IN scores IF round(x, 12) >= cut
            AND (round(x, 12) < upper OR round(x, 12) = top AND upper = top)]) AS actual,
        len([x FOR x IN earlier IF round(x, 12) >= cut
            AND (round(x, 12) < upper OR round(x, 12) = top AND upper = top)]) AS expected
    FROM bins JOIN neighbours USING (snapshot_date)
), shares AS (
    SELECT snapshot_date, bin_count, cut_count,
        if(actual > 0, actual / sum(actual) OVER same, 1e-6) AS a,
        if(expected > 0, expected / sum(expected) OVER same, 1e-6) AS e
    FROM sizes WINDOW same AS (PARTITION BY snapshot_date, bin_count)
)
SELECT
    snapshot_date, bin_count, reference_snapshot, coalesce(max(cut_count), 0) AS cut_count,
    CASE WHEN max(len(scores)) = 0 THEN NULL WHEN max(cut_count) <= 2 THEN 0 ELSE sum((a - e) * ln(a / e)) END AS psi
FROM neighbours CROSS JOIN unnest([5, 10, 20, 50]) AS counts(bin_count)
LEFT JOIN shares USING (snapshot_date, bin_count)
GROUP BY snapshot_date, bin_count, reference_snapshot
