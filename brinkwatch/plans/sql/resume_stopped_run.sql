-- Each ticker's rows in the tables of an unbroken run.
SELECT ticker, n_prices, count(distress) AS n_features, count(distress) AS n_labeled, count(score) AS n_scores,
       count(*) FILTER (distress = 1) AS n_distress, arg_max(score, date) AS last_score
FROM (SELECT ticker, count(*) AS n_prices FROM ingest_prices GROUP BY ticker)
LEFT JOIN create_labels USING (ticker)
LEFT JOIN score_full_series USING (ticker, date)
GROUP BY ticker, n_prices
