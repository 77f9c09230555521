-- AUC and Brier score per model and month.
WITH ranked AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
           rank() OVER (PARTITION BY model_name, month ORDER BY round(score, 9))
               + (count(*) OVER (PARTITION BY model_name, month, round(score, 9)) - 1) / 2 AS mid_rank
    FROM known_outcomes
)
SELECT model_name, month, count(*) AS n_rows, count(*) FILTER (distress = 1) AS n_distress,
       count(*) FILTER (score >= 0.5) AS n_flagged,
       (sum(mid_rank * distress) - n_distress * (n_distress + 1) / 2)
           / nullif(n_distress * (n_rows - n_distress), 0) AS auc,
       avg((score - distress) ** 2) AS brier
FROM ranked
GROUP BY model_name, month
