-- The headline archive as it must come back from CSV.
SELECT headline_id, published_utc, ticker, split_part(ticker, '.', 1) AS query,
       coalesce(title, '') AS title, sentiment, coalesce(link, '') AS link, date
FROM clean_headlines
