-- The exact AUC per country and overall, which the binned estimate must come close to.
WITH scoped AS (
    SELECT unnest(['country', 'total']) AS level, unnest([country, 'ALL']) AS country, score, distress
    FROM known_outcomes
    WHERE model_name = 'current'
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY level, country ORDER BY score)
                  + (count(*) OVER (PARTITION BY level, country, score) - 1) / 2 AS mid_rank
    FROM scoped
)
SELECT level, country, count(*) AS n_rows, count(*) FILTER (distress = 1) AS n_distress,
       (sum(mid_rank * distress) - n_distress * (n_distress + 1) / 2)
           / nullif(n_distress * (n_rows - n_distress), 0) AS auc
FROM ranked
GROUP BY level, country
