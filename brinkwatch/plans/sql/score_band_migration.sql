-- Moves between risk bands in consecutive months.
WITH bands AS (
    SELECT ticker, month, least(floor(5 * score) + 1, 5)::INTEGER AS band FROM month_end_scores
)
SELECT a.band AS from_band, b.band AS to_band, count(*) AS n_moves, count(DISTINCT a.ticker) AS n_tickers,
       count(*) / sum(count(*)) OVER (PARTITION BY a.band) AS share
FROM bands a JOIN bands b ON a.ticker = b.ticker AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY a.band, b.band
