-- One row per watchlist and distinct member.
SELECT DISTINCT watchlist_id, coalesce(start_date, DATE '2018-01-01') AS start_date, ticker
FROM (SELECT *, unnest(string_split(tickers, ',')) AS ticker FROM watchlists)
WHERE ticker <> ''
