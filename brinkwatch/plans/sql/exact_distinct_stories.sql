-- The exact story counts, which the sketches must come close to.
WITH linked AS (
    SELECT ticker AS symbol, year(date)::INTEGER AS published_in, link
    FROM clean_headlines WHERE date IS NOT NULL AND link <> ''
)
SELECT ['ticker_year', 'ticker', 'year', 'total'][grouping(symbol, published_in) + 1] AS level,
       coalesce(symbol, 'ALL') AS ticker, coalesce(published_in, 0) AS year,
       count(*) AS n_rows, count(DISTINCT link) AS n_stories
FROM linked
GROUP BY CUBE (symbol, published_in)
