-- Mean contributions and leading counts per country, year and feature.
SELECT country, year(date)::INTEGER AS year, feature, count(*) AS n_rows, avg(contribution) AS mean_contribution,
       avg(abs(contribution)) AS mean_abs_contribution, count(*) FILTER (rank = 1) AS n_leading
FROM contributions JOIN issuer_countries USING (ticker)
GROUP BY ALL
