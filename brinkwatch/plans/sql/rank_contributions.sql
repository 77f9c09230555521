-- The ranked contributions of each ticker's latest row.
SELECT * FROM contributions
QUALIFY date = max(date) OVER (PARTITION BY ticker)
