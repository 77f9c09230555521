-- Complete rows in time order, the first four fifths for training.
SELECT date, ticker, distress, row_number() OVER (ORDER BY date, ticker) AS row_pos,
       CASE WHEN row_pos <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'test' END AS split
FROM create_labels
WHERE gdp_growth IS NOT NULL AND inflation IS NOT NULL AND news_sent_mean IS NOT NULL
