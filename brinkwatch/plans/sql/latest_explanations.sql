-- Each ticker's latest scored row.
SELECT ticker, date, score, COLUMNS('^contrib_')
FROM score_full_series
QUALIFY date = max(date) OVER (PARTITION BY ticker)
