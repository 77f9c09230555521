-- The addresses that the watchlists need.
WITH needs AS (
    SELECT watchlist_id, 'news' AS source,
           format('https://news.example/rss/search?q={0}&hl={1}&gl={2}&ceid={2}:{1}',
                  replace(url_encode(split_part(ticker, '.', 1)), '%2F', '/'),
                  coalesce(news_lang, 'en'), coalesce(news_region, 'IN')) AS url
    FROM watchlists JOIN watchlist_members USING (watchlist_id)
    UNION ALL
    SELECT watchlist_id, 'macro',
           format('https://macro.example/v2/country/{}/indicator/{}?format=json&per_page=10000',
                  coalesce(country, 'IN'), unnest(['NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG']))
    FROM watchlists
)
SELECT url, source, count(DISTINCT watchlist_id) AS n_watchlists
FROM needs
GROUP BY ALL
