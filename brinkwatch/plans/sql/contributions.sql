-- The current model's contributions in long form, ranked within each scored row.
SELECT ticker, date, feature, coalesce(value, 0) * weight / (feature_scale + 1e-12) AS contribution,
       CAST(row_number() OVER (PARTITION BY ticker, date ORDER BY round(abs(contribution), 9) DESC,
           feature) AS INTEGER) AS rank
FROM feature_values JOIN risk_models USING (feature)
WHERE model_name = 'current'
