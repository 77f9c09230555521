-- The features once without macro figures and once without news.
SELECT 'macro' AS absent_source, * REPLACE (NULL::DOUBLE AS gdp_growth, NULL::DOUBLE AS inflation)
FROM build_features
UNION ALL
SELECT 'news', * REPLACE (NULL AS news_sent_mean, 0 AS news_sent_count, NULL AS news_sent_neg_rate)
FROM build_features
