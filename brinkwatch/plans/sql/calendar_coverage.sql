-- The numbered trading calendar with the tickers quoted and priced on each date.
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS session,
       count(*) AS n_quoted, count(price) AS n_priced
FROM ingest_prices
GROUP BY date
