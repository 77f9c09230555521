-- Tone over the seven days that end with each date.
WITH windows AS (
    SELECT ticker, sentiment, date + unnest(range(7))::INTEGER AS end_date
    FROM (SELECT DISTINCT * FROM clean_headlines)
    WHERE date IS NOT NULL AND sentiment IS NOT NULL
)
SELECT ticker, end_date, count(*) AS n_headlines, count(*) FILTER (sentiment < -0.2e0) AS n_negative,
       avg(sentiment) AS mean_sentiment
FROM windows
GROUP BY ALL
