-- Each issuer's latest features, shifted to the conditions of every month of its country, and scored.
WITH placed AS (
    SELECT ticker, date, CAST(date_trunc('month', date) AS DATE) AS month, country, sector, feature,
           coalesce(value, 0) AS value
    FROM feature_values JOIN issuer_countries USING (ticker)
), conditions AS (
    SELECT country, month, feature, avg(value) AS level FROM placed GROUP BY ALL
), bases AS (
    SELECT * FROM placed QUALIFY date = max(date) OVER (PARTITION BY ticker)
), scored AS (
    SELECT s.month, b.country, b.sector, b.ticker,
           1 / (1 + exp(-min(intercept) - sum(weight * (b.value - feature_mean) / feature_scale))) AS base,
           1 / (1 + exp(-min(intercept) - sum(weight * (b.value + s.level - o.level - feature_mean) / feature_scale)))
               AS stressed
    FROM bases b
    JOIN conditions o ON (o.country, o.month, o.feature) = (b.country, b.month, b.feature)
    JOIN conditions s ON (s.country, s.feature) = (b.country, b.feature)
    JOIN risk_models m ON m.feature = b.feature AND model_name = 'current'
    GROUP BY ALL
)
SELECT month, country, sector, count(*) AS n_issuers, count(*) FILTER (stressed >= 0.5) AS n_flagged,
       count(*) FILTER (stressed >= 0.5 AND base < 0.5) AS n_newly_flagged,
       avg(base) AS mean_base_score, avg(stressed) AS mean_stressed_score
FROM scored
GROUP BY ALL
