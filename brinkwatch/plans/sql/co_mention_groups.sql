-- Connected groups of tied tickers.
WITH RECURSIVE reach (ticker, reached_from) AS (
    SELECT DISTINCT ticker, ticker FROM headlines
    UNION
    SELECT other, reached_from FROM reach JOIN story_ties USING (ticker) WHERE reached_from < other
)
SELECT ticker, group_ticker, count(*) OVER (PARTITION BY group_ticker) AS group_size, coalesce(n_ties, 0) AS n_ties
FROM (SELECT ticker, min(reached_from) AS group_ticker FROM reach GROUP BY ticker)
LEFT JOIN (SELECT ticker, count(*) AS n_ties FROM story_ties GROUP BY ticker) USING (ticker)
