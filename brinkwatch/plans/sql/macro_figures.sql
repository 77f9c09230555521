-- Each usable response's mean figure per year, for the two indicators.
SELECT country, indicator, year, response_id, pulled_at, avg(value) AS figure
FROM macro_records
WHERE indicator IS NOT NULL
GROUP BY ALL
