-- Upward crossings of the cut-off, their main cause and their end.
WITH crossings AS (
    SELECT ticker, date, score, lag(score) OVER history AS previous_score,
           min(CASE WHEN score < 0.5 THEN date END)
               OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cleared_date
    FROM score_full_series
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
    QUALIFY score >= 0.5 AND previous_score < 0.5
), steps AS (
    SELECT ticker, date, feature,
           contribution - lag(contribution) OVER (PARTITION BY ticker, feature ORDER BY date) AS step
    FROM contributions
)
SELECT ticker, date, score, previous_score, feature AS driver, step AS driver_change, cleared_date
FROM crossings JOIN steps USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY round(step, 9) DESC, feature) = 1
