-- Yearly outcomes per tenth of each day's ranking.
WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY date ORDER BY round(score, 9), ticker) - 1)
                  // count(*) OVER (PARTITION BY date) + 1 AS decile
    FROM known_outcomes
    WHERE model_name = 'current'
)
SELECT year(date)::INTEGER AS year, decile::INTEGER AS decile, count(*) AS n_rows, avg(score) AS mean_score,
       avg(distress) AS distress_rate, avg(fwd_ret_30d) AS mean_fwd_ret
FROM ranked
GROUP BY ALL
