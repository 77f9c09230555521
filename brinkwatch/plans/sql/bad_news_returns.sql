-- Mean price paths around bad news days and other news days.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS row_no FROM build_features
), news_days AS (
    SELECT ticker, row_no, price, CASE WHEN news_sent_neg_rate > 0.5 THEN 'bad' ELSE 'other' END AS tone,
           unnest(range(-7, 31))::INTEGER AS row_offset
    FROM numbered
    WHERE news_sent_neg_rate IS NOT NULL AND price > 0
)
SELECT tone, row_offset, count(*) AS n_events, avg(n.price / e.price - 1) AS mean_return,
       count(*) FILTER (n.price / e.price - 1 < 0) / count(*) AS share_down
FROM news_days e JOIN numbered n ON n.ticker = e.ticker AND n.row_no = e.row_no + e.row_offset
GROUP BY ALL
