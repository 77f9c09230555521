-- The features in long form, nulls included.
SELECT date, ticker, unnest(range(10))::INTEGER AS feature_pos,
       unnest(['ret_7d', 'ret_30d', 'vol_30d', 'mom_30d', 'mdd_90d', 'gdp_growth', 'inflation',
               'news_sent_mean', 'news_sent_count', 'news_sent_neg_rate']) AS feature,
       unnest([ret_7d, ret_30d, vol_30d, mom_30d, mdd_90d, gdp_growth, inflation,
               news_sent_mean, news_sent_count, news_sent_neg_rate]) AS value
FROM build_features
