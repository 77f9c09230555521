-- Each watchlist's prices per date, in member order.
WITH days AS (
    SELECT DISTINCT watchlist_id, date
    FROM watchlist_members JOIN ingest_prices USING (ticker)
    WHERE date >= start_date
)
SELECT watchlist_id, date, list(price ORDER BY ticker) AS prices, CAST(count(price) AS INTEGER) AS n_priced
FROM days JOIN watchlist_members USING (watchlist_id) LEFT JOIN ingest_prices USING (ticker, date)
GROUP BY watchlist_id, date
