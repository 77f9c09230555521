-- Missing and complete rows per country and month.
SELECT country, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT ticker) AS n_tickers,
       count(*) - count(gdp_growth) AS n_no_gdp, count(*) - count(inflation) AS n_no_inflation,
       count(*) - count(news_sent_mean) AS n_no_news, count(row_pos) AS n_complete,
       count(row_pos) FILTER (distress = 1) AS n_complete_distress,
       count(row_pos) FILTER (fwd_ret_30d IS NULL) AS n_complete_unknown
FROM create_labels JOIN issuer_countries USING (ticker) LEFT JOIN chronological_split USING (date, ticker, distress)
GROUP BY ALL
