-- Scores after the home country has moved to the candidate model.
SELECT ticker, date, price, model_name, score
FROM build_features JOIN model_scores USING (date, ticker) JOIN issuer_countries USING (ticker)
WHERE model_name = CASE WHEN country = 'IN' THEN 'candidate' ELSE 'current' END
