-- Every landed model's score on the rows whose forward return is known.
SELECT model_name, date, ticker, country, score, distress, fwd_ret_30d
FROM create_labels JOIN model_scores USING (date, ticker) JOIN issuer_countries USING (ticker)
WHERE fwd_ret_30d IS NOT NULL
