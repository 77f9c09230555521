-- Coefficients on the features' own scale, ranked by magnitude and by sign.
SELECT model_name, feature, weight / (feature_scale + 1e-12) AS coef,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY round(abs(coef), 9) DESC,
           feature) AS INTEGER) AS magnitude_rank,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY round(coef, 9), feature) AS INTEGER) AS signed_rank
FROM risk_models
