-- Issuers' headline counts merged with the watchlists' languages by country.
WITH supply AS (
    SELECT country, ticker, count(headline_id) AS n FROM issuers LEFT JOIN headlines USING (ticker) GROUP BY ALL
), demand AS (
    SELECT country, news_lang, count(*) AS n FROM watchlists GROUP BY ALL
)
SELECT coalesce(s.country, d.country) AS country, ticker, s.n AS n_x, news_lang, d.n AS n_y,
       CAST(dense_rank() OVER (ORDER BY coalesce(s.country, d.country) NULLS LAST) AS INTEGER) AS key_rank
FROM supply s FULL JOIN demand d ON s.country IS NOT DISTINCT FROM d.country
