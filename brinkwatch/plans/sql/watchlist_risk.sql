-- The daily scores of each watchlist's members.
SELECT watchlist_id, date, count(*) AS n_scored, count(*) FILTER (score >= 0.5) AS n_flagged, avg(score) AS mean_score,
       max(score) AS max_score, first(ticker ORDER BY round(score, 9) DESC, ticker) AS riskiest_ticker
FROM watchlist_members JOIN score_full_series USING (ticker)
WHERE date >= start_date
GROUP BY watchlist_id, date
