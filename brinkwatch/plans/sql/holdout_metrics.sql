-- The quality of the current model on the test rows. The AUC follows from mid-ranks.
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM holdout_scores
), counts AS (
    SELECT count(*) AS n, count(*) FILTER (y_true = 1) AS p, count(*) FILTER (pred = 1) AS flagged,
           count(*) FILTER (y_true = 1 AND pred = 1) AS tp, count(*) FILTER (y_true = pred) AS agreed,
           sum(mid_rank * y_true) AS rank_sum
    FROM ranked
)
SELECT (rank_sum - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS auc, coalesce(2 * tp / nullif(p + flagged, 0), 0) AS f1,
       coalesce(tp / nullif(flagged, 0), 0) AS precision, coalesce(tp / nullif(p, 0), 0) AS recall,
       coalesce(agreed / nullif(n, 0), 0) AS accuracy, (SELECT count(*) FROM chronological_split) - n AS n_train,
       n AS n_test
FROM counts
