-- Landed quotes per ticker and verdict.
WITH judged AS (
    SELECT ticker, trade_date,
           CASE WHEN ticker NOT IN (SELECT ticker FROM issuers) THEN 'unknown_ticker'
                WHEN trade_date < DATE '2018-01-01' THEN 'before_start'
                WHEN row_number() OVER (PARTITION BY ticker, trade_date, pulled_at) > 1 THEN 'repeated'
                WHEN pulled_at < max(pulled_at) OVER (PARTITION BY ticker, trade_date) THEN 'superseded'
                WHEN adj_close IS NULL OR NOT isfinite(adj_close) THEN 'no_price'
                WHEN adj_close <= 0 THEN 'not_positive'
                ELSE 'ok' END AS verdict
    FROM daily_quotes
)
SELECT ticker, verdict, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM judged
GROUP BY ALL
