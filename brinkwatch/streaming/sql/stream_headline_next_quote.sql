-- Each negative headline with the first quote pulled within 72 hours.
SELECT headline_id, h.ticker, published_utc, q.pulled_at AS quote_pulled_at, q.date AS trade_date, q.price
FROM (SELECT DISTINCT * FROM clean_headlines WHERE date IS NOT NULL AND sentiment < -0.2e0) h
LEFT JOIN (SELECT * FROM clean_quotes WHERE price IS NOT NULL) q
  ON q.ticker = h.ticker AND q.date >= h.date AND q.pulled_at BETWEEN published_utc AND published_utc + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY q.pulled_at, q.date DESC) = 1
