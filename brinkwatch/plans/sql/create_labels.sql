-- Features with the return over the next 30 rows and the distress label.
SELECT *, lead(price, 30) OVER (PARTITION BY ticker ORDER BY date) / nullif(price, 0) - 1 AS fwd_ret_30d,
       CASE WHEN fwd_ret_30d <= -0.1e0 THEN 1 ELSE 0 END AS distress
FROM build_features
