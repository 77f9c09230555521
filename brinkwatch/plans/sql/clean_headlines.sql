-- Every delivered headline with its UTC day, and unusable sentiment as null.
SELECT headline_id, ticker, published_utc, title, link, pulled_at,
       CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment,
       CAST(timezone('UTC', published_utc) AS DATE) AS date
FROM headlines
