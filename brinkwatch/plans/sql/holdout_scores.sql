-- The current model on the test rows.
SELECT date, ticker, distress AS y_true, score, CAST(score >= 0.5 AS INTEGER) AS pred
FROM chronological_split JOIN score_full_series USING (date, ticker)
WHERE split = 'test'
