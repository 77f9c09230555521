-- The ten highest scores per country and day, with the rank of the day before.
WITH ranked AS (
    SELECT country, date,
           CAST(row_number()
               OVER (PARTITION BY country, date ORDER BY round(score, 9) DESC, ticker) AS INTEGER) AS rank,
           ticker, score
    FROM score_full_series JOIN issuer_countries USING (ticker)
)
SELECT *, lag(rank) OVER (PARTITION BY ticker ORDER BY date) AS previous_rank
FROM ranked
QUALIFY rank <= 10
