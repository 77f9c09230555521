-- The 50 newest headlines of each ticker.
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY published_utc DESC, headline_id) AS INTEGER) AS rank,
       headline_id, published_utc, coalesce(title, '') AS title, sentiment, coalesce(link, '') AS link
FROM clean_headlines
WHERE published_utc IS NOT NULL
QUALIFY rank <= 50
