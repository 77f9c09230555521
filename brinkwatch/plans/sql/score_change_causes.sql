-- Each ticker's change of score over its last 30 rows, by source.
WITH parts AS (
    SELECT ticker, date, score, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age,
           contrib_ret_7d + contrib_ret_30d + contrib_vol_30d + contrib_mom_30d + contrib_mdd_90d AS from_price,
           contrib_gdp_growth + contrib_inflation AS from_macro,
           contrib_news_sent_mean + contrib_news_sent_count + contrib_news_sent_neg_rate AS from_news
    FROM score_full_series
)
SELECT ticker, row_number() OVER (ORDER BY round(l.score - e.score, 9) DESC, ticker) AS rank, l.date, l.score,
       e.date AS earlier_date, e.score AS earlier_score, l.from_price - e.from_price AS price_change,
       l.from_macro - e.from_macro AS macro_change, l.from_news - e.from_news AS news_change
FROM parts l JOIN parts e USING (ticker)
WHERE l.age = 1 AND e.age = 31
