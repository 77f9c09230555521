-- The news features with each headline counted at its ticker's next priced session.
WITH sessions AS (
    SELECT ticker, date, min(date) OVER (PARTITION BY ticker) AS first_session
    FROM ingest_prices WHERE price IS NOT NULL
)
SELECT s.ticker, s.date, avg(sentiment) AS news_sent_mean, count(sentiment) AS news_sent_count,
       count(*) FILTER (sentiment < -0.2e0) / count(*) AS news_sent_neg_rate,
       count(*) FILTER (h.date < s.date) AS n_moved
FROM clean_headlines h ASOF JOIN sessions s ON h.ticker = s.ticker AND h.date <= s.date
WHERE h.date >= first_session
GROUP BY ALL
