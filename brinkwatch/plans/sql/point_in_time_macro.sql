-- For each issuer and day, the latest finished year in the newest response pulled before that day.
WITH days AS (
    SELECT ticker, date, country FROM filled_prices JOIN issuer_countries USING (ticker)
), newest AS (
    SELECT d.country, d.date, r.indicator, r.response_id
    FROM (SELECT DISTINCT country, date FROM days) d
    JOIN (SELECT DISTINCT country, indicator, response_id, pulled_at FROM macro_figures) r
      ON r.country = d.country AND timezone('UTC', r.pulled_at) < CAST(d.date AS TIMESTAMP)
    QUALIFY row_number()
        OVER (PARTITION BY d.country, d.date, r.indicator ORDER BY pulled_at DESC, response_id DESC) = 1
), figures AS (
    SELECT n.country, n.date, n.indicator, f.year, f.figure
    FROM newest n JOIN macro_figures f ON f.response_id = n.response_id AND f.year < year(n.date)
    QUALIFY row_number() OVER (PARTITION BY n.country, n.date, n.indicator ORDER BY f.year DESC) = 1
)
SELECT ticker, date, g.year AS gdp_year, g.figure AS gdp_growth, i.year AS inflation_year, i.figure AS inflation
FROM days
LEFT JOIN (SELECT * FROM figures WHERE indicator = 'gdp_growth') g USING (country, date)
LEFT JOIN (SELECT * FROM figures WHERE indicator = 'inflation') i USING (country, date)
