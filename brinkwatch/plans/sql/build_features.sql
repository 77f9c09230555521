-- Price factors with the macro figures and news of the same day.
SELECT date, ticker, price, ret_7d, ret_30d, vol_30d, mom_30d, mdd_90d, gdp_growth, inflation,
       news_sent_mean, news_sent_count, news_sent_neg_rate
FROM price_factors
JOIN issuer_countries USING (ticker)
LEFT JOIN daily_macro USING (country, date)
LEFT JOIN daily_news_sentiment USING (ticker, date)
