-- Each feature's training mean and population deviation.
SELECT feature, feature_pos, count(*) AS n_train, avg(value) AS feature_mean,
       CASE WHEN stddev_pop(value) < 1e-12 THEN 1 ELSE stddev_pop(value) END AS feature_scale
FROM feature_values JOIN chronological_split USING (date, ticker)
WHERE split = 'train'
GROUP BY feature, feature_pos
