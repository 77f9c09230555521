-- Confusion counts and rates at each whole-percent cut-off.
WITH judged AS (
    SELECT y_true, score, unnest(range(101)) AS cutoff_pct FROM holdout_scores
), counts AS (
    SELECT cutoff_pct::INTEGER AS cutoff_pct,
           count(*) FILTER (y_true = 1 AND score >= cutoff_pct / 100) AS tp,
           count(*) FILTER (y_true = 0 AND score >= cutoff_pct / 100) AS fp,
           count(*) FILTER (y_true = 1 AND score < cutoff_pct / 100) AS fn,
           count(*) FILTER (y_true = 0 AND score < cutoff_pct / 100) AS tn
    FROM range(101) AS cutoffs (cutoff_pct) LEFT JOIN judged USING (cutoff_pct)
    GROUP BY 1
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM counts
