-- Runs of at least three negative headlines with no pause over six hours.
WITH marked AS (
    SELECT *, epoch_us(published_utc) - lag(epoch_us(published_utc))
               OVER (PARTITION BY ticker ORDER BY published_utc) AS pause
    FROM (SELECT DISTINCT * FROM clean_headlines)
    WHERE date IS NOT NULL AND sentiment < -0.2e0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 21600000000) OVER (PARTITION BY ticker ORDER BY published_utc) AS burst
    FROM marked
)
SELECT ticker, min(published_utc) AS first_utc, max(published_utc) AS last_utc, count(*) AS n_headlines,
       avg(sentiment) AS mean_sentiment, min(sentiment) AS min_sentiment
FROM numbered
GROUP BY ticker, burst
HAVING count(*) >= 3
