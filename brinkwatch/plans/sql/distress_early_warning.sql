-- Distress episodes and the first flag within the 30 rows before each.
WITH numbered AS (
    SELECT ticker, date, distress, fwd_ret_30d, score, row_number() OVER (PARTITION BY ticker ORDER BY date) AS row_no,
           row_no - row_number() OVER (PARTITION BY ticker, distress ORDER BY date) AS stretch
    FROM create_labels JOIN score_full_series USING (date, ticker)
), episodes AS (
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_rows,
           min(fwd_ret_30d) AS worst_fwd_ret, min(row_no) AS first_row
    FROM numbered
    WHERE distress = 1
    GROUP BY ticker, stretch
)
SELECT e.ticker, start_date, end_date, n_rows, worst_fwd_ret, min(date) AS warned_date,
       max(first_row - row_no)::INTEGER AS lead_rows
FROM episodes e
LEFT JOIN (SELECT * FROM numbered WHERE score >= 0.5) n
    ON n.ticker = e.ticker AND row_no BETWEEN first_row - 30 AND first_row
GROUP BY ALL
