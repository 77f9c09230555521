-- Returns, volatility, momentum and drawdown, where all exist.
WITH returns AS (
    SELECT *, price / nullif(lag(price, 7) OVER history, 0) - 1 AS ret_7d,
           price / nullif(lag(price, 30) OVER history, 0) - 1 AS ret_30d,
           price / nullif(max(price) OVER (history ROWS 89 PRECEDING), 0) - 1 AS mdd_90d
    FROM filled_prices
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, price, ret_7d, ret_30d, stddev_samp(ret_7d) OVER recent AS vol_30d, ret_30d AS mom_30d, mdd_90d,
       stale_rows
FROM returns
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
QUALIFY count(ret_7d) OVER recent >= 5 AND ret_7d IS NOT NULL AND ret_30d IS NOT NULL AND mdd_90d IS NOT NULL
