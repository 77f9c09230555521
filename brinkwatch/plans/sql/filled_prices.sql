-- Every ticker's last known price on every calendar date since its first.
WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS session FROM (SELECT DISTINCT date FROM ingest_prices)
), quoted AS (
    SELECT * FROM ingest_prices JOIN calendar USING (date) WHERE price IS NOT NULL
), grid AS (
    SELECT ticker, date, session
    FROM (SELECT ticker, min(date) AS listed FROM quoted GROUP BY ticker) JOIN calendar ON date >= listed
)
SELECT g.ticker, g.date, q.price, q.date AS price_date, CAST(g.session - q.session AS INTEGER) AS stale_rows
FROM grid g ASOF JOIN quoted q ON g.ticker = q.ticker AND g.date >= q.date
