-- The population stability index of each feature and holdout month.
WITH long AS (
    SELECT feature, split, CAST(date_trunc('month', date) AS DATE) AS month, round(value, 9) AS value
    FROM feature_values JOIN chronological_split USING (date, ticker)
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM long WHERE split = 'train' GROUP BY feature)
), binned AS (
    SELECT feature, split, month, len([edge FOR edge IN edges IF edge < value]) AS bin
    FROM long JOIN deciles USING (feature)
), cells AS (
    SELECT feature, month, count(*) AS n_rows, unnest(range(10)) AS bin
    FROM binned WHERE split = 'test' GROUP BY feature, month
), shares AS (
    SELECT feature, month, n_rows, (coalesce(in_month, 0) + 0.5e0) / (n_rows + 5) AS a,
           (coalesce(in_train, 0) + 0.5e0) / (n_train + 5) AS b
    FROM cells
    JOIN feature_moments USING (feature)
    LEFT JOIN (SELECT feature, month, bin, count(*) AS in_month FROM binned WHERE split = 'test' GROUP BY ALL)
        USING (feature, month, bin)
    LEFT JOIN (SELECT feature, bin, count(*) AS in_train FROM binned WHERE split = 'train' GROUP BY ALL)
        USING (feature, bin)
)
SELECT feature, month, n_rows, sum((a - b) * ln(a / b)) AS psi
FROM shares
GROUP BY ALL
