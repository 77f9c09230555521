-- Tickers that share at least two stories, in both directions.
WITH mentions AS (
    SELECT DISTINCT link, ticker FROM headlines WHERE link <> ''
)
SELECT a.ticker, b.ticker AS other, count(*) AS weight
FROM mentions a JOIN mentions b ON a.link = b.link AND a.ticker <> b.ticker
GROUP BY ALL
HAVING count(*) >= 2
