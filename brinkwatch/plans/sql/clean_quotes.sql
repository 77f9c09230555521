-- Distinct quote pulls, with unusable prices as null.
SELECT DISTINCT ticker, trade_date AS date, CASE WHEN isfinite(adj_close) THEN adj_close END AS price, volume, pulled_at
FROM daily_quotes
