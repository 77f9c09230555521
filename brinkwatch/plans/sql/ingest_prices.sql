-- The latest pull of each configured issuer and trading day.
SELECT ticker, date, price
FROM clean_quotes
WHERE date >= DATE '2018-01-01' AND ticker IN (SELECT ticker FROM issuers)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY pulled_at DESC) = 1
