-- The latest pull of every ticker and day.
SELECT *, min(pulled_at) OVER (PARTITION BY ticker, date) AS first_pulled_at
FROM clean_quotes
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY ticker, date)
