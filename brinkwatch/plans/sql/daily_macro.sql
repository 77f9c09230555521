-- Annual rows repeated for each day from a country's first stamp to its last.
WITH annual AS (
    SELECT country, make_date(obs_year, 1, 1) AS date,
           avg(obs_value) FILTER (indicator_code = 'NY.GDP.MKTP.KD.ZG') AS gdp_growth,
           avg(obs_value) FILTER (indicator_code = 'FP.CPI.TOTL.ZG') AS inflation
    FROM macro_readings
    WHERE isfinite(obs_value) AND indicator_code IN ('NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG')
    GROUP BY ALL
), days AS (
    SELECT country, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM annual
    GROUP BY country
)
SELECT d.country, d.date, gdp_growth, inflation
FROM days d ASOF JOIN annual a ON d.country = a.country AND d.date >= a.date
