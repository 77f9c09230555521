-- Stretches of carried prices and the price that ended each.
WITH runs AS (
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_rows,
           min(price) AS price
    FROM filled_prices
    WHERE stale_rows > 0
    GROUP BY ticker, price_date
)
SELECT r.*, n.price AS next_price, n.price / nullif(r.price, 0) - 1 AS jump
FROM runs r ASOF LEFT JOIN filled_prices n ON r.ticker = n.ticker AND r.end_date < n.date
