-- The annual table according to the newest usable responses.
WITH newest AS (
    SELECT * FROM macro_figures
    QUALIFY rank() OVER (PARTITION BY country, indicator ORDER BY pulled_at DESC, response_id DESC) = 1
)
SELECT country, make_date(year, 1, 1) AS date,
       max(figure) FILTER (indicator = 'gdp_growth') AS gdp_growth,
       max(figure) FILTER (indicator = 'inflation') AS inflation
FROM newest
GROUP BY ALL
