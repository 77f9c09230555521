-- The yearly distress rate for three horizons and three depths.
WITH returns AS (
    SELECT year(date)::INTEGER AS year,
           [lead(price, 7) OVER history, lead(price, 30) OVER history, lead(price, 90) OVER history] AS later, price
    FROM price_factors
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
), by_horizon AS (
    SELECT year, unnest([7, 30, 90]) AS horizon, unnest(later) / nullif(price, 0) - 1 AS ahead FROM returns
), by_fall AS (
    SELECT *, unnest([5, 10, 20]) AS fall_pct, unnest([-0.05e0, -0.1e0, -0.2e0]) AS threshold FROM by_horizon
)
SELECT horizon, fall_pct, year, count(*) AS n_rows, count(*) - count(ahead) AS n_unknown,
       count(*) FILTER (ahead <= threshold) AS n_distress, n_distress / nullif(count(ahead), 0) AS distress_rate
FROM by_fall
GROUP BY horizon, fall_pct, year
