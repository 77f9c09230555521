-- Every landed model's score and list of contributions for every feature row.
SELECT model_name, date, ticker,
       1 / (1 + exp(-(min(intercept) + sum(weight * (coalesce(value, 0) - feature_mean) / feature_scale
           ORDER BY v.feature_pos)))) AS score,
       list(coalesce(value, 0) * weight / (feature_scale + 1e-12) ORDER BY v.feature_pos) AS parts
FROM feature_values v JOIN risk_models USING (feature)
GROUP BY model_name, date, ticker
