-- The versions of each ticker and day, from all pulls at once.
WITH marked AS (
    SELECT *, row_number() OVER pulls = 1 OR price IS DISTINCT FROM lag(price) OVER pulls AS opens
    FROM clean_quotes
    WINDOW pulls AS (PARTITION BY ticker, date ORDER BY pulled_at)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ticker, date ORDER BY pulled_at)::INTEGER AS version FROM marked
)
SELECT ticker, date, version, min(price) AS price, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY ticker, date ORDER BY version) AS valid_to, count(*) AS n_pulls
FROM numbered
GROUP BY ticker, date, version
