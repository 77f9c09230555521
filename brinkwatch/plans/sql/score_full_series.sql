-- The current model's score and contributions for every issuer and day.
SELECT date, ticker, price,
       parts[1] AS contrib_ret_7d, parts[2] AS contrib_ret_30d, parts[3] AS contrib_vol_30d,
       parts[4] AS contrib_mom_30d, parts[5] AS contrib_mdd_90d,
       parts[6] AS contrib_gdp_growth, parts[7] AS contrib_inflation,
       parts[8] AS contrib_news_sent_mean, parts[9] AS contrib_news_sent_count, parts[10] AS contrib_news_sent_neg_rate,
       score
FROM build_features JOIN model_scores USING (date, ticker)
WHERE model_name = 'current'
