-- Month-end scores with subtotals.
SELECT month, CASE grouping(i.country, i.sector) WHEN 0 THEN 'sector' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       coalesce(i.country, 'ALL') AS country, coalesce(i.sector, 'ALL') AS sector, count(*) AS n_issuers,
       count(*) FILTER (score >= 0.5) AS n_flagged, avg(score) AS mean_score, median(score) AS median_score
FROM month_end_scores JOIN issuer_countries i USING (ticker)
GROUP BY month, ROLLUP (i.country, i.sector)
