-- The news features per ticker and UTC day.
SELECT ticker, date, avg(sentiment) AS news_sent_mean, count(sentiment) AS news_sent_count,
       count(*) FILTER (sentiment < -0.2e0) / count(*) AS news_sent_neg_rate
FROM clean_headlines
WHERE date IS NOT NULL
GROUP BY ALL
