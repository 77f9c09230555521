-- Each ticker's last score of each month.
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(score, date) AS score
FROM score_full_series
GROUP BY ALL
