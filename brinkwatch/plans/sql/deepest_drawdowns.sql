-- Issuers ranked by drawdown on the latest date.
SELECT ticker, date, row_number() OVER (ORDER BY mdd_90d, ticker) AS rank, price, mdd_90d, ret_30d, vol_30d, stale_rows
FROM price_factors
WHERE date = (SELECT max(date) FROM price_factors)
