-- Pearson correlations among the features and the forward return.
WITH long AS (
    SELECT date, ticker, feature, value FROM feature_values
    UNION ALL
    SELECT date, ticker, 'fwd_ret_30d', fwd_ret_30d FROM create_labels
)
SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS n_rows,
       CASE WHEN stddev_pop(a.value) FILTER (b.value IS NOT NULL) >= 1e-12
             AND stddev_pop(b.value) FILTER (a.value IS NOT NULL) >= 1e-12
            THEN corr(a.value, b.value) END AS correlation
FROM long a JOIN long b ON a.date = b.date AND a.ticker = b.ticker AND a.feature < b.feature
GROUP BY a.feature, b.feature
