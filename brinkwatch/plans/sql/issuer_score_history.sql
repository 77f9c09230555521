-- The scores of the most quoted issuer in date order.
SELECT ticker, date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS row_pos, price, score
FROM score_full_series
WHERE ticker = (
    SELECT ticker FROM issuers LEFT JOIN daily_quotes USING (ticker)
    GROUP BY ticker ORDER BY count(pulled_at) DESC, ticker LIMIT 1
)
