-- A split between dates that sets aside the labels reaching into the test period.
WITH known AS (
    SELECT date, ticker, distress, lead(date, 30) OVER (PARTITION BY ticker ORDER BY date) AS label_date
    FROM create_labels
    QUALIFY gdp_growth + inflation + news_sent_mean + fwd_ret_30d IS NOT NULL
), boundary AS (
    SELECT date FROM known QUALIFY row_number() OVER (ORDER BY date) = 4 * count(*) OVER () // 5 + 1
)
SELECT *, CASE WHEN date >= (SELECT * FROM boundary) THEN 'test'
               WHEN label_date >= (SELECT * FROM boundary) THEN 'embargo' ELSE 'train' END AS split
FROM known
