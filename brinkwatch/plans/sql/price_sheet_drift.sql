-- The range of the ratio between the prices that a sheet holds and the current ones, per sheet and ticker.
SELECT sheet_id, ticker, count(*) FILTER (cell > 0) AS n_days, count(*) - n_days AS n_gaps,
       min(cell / price) FILTER (cell > 0) AS min_ratio, max(cell / price) FILTER (cell > 0) AS max_ratio,
       coalesce(max_ratio > min_ratio * 1.01e0, false) AS distorts_returns
FROM sheet_cells JOIN ingest_prices USING (ticker, date)
WHERE price > 0
GROUP BY sheet_id, ticker
