-- Standardised features and balancing weights.
WITH scaled AS (
    SELECT date, ticker, split, distress, list((value - feature_mean) / feature_scale ORDER BY feature_pos) AS z
    FROM chronological_split JOIN feature_values USING (date, ticker) JOIN feature_moments USING (feature, feature_pos)
    GROUP BY ALL
)
SELECT date, ticker, split, distress,
       CASE WHEN split = 'train'
            THEN count(*) OVER (PARTITION BY split)
                / (2 * count(*) OVER (PARTITION BY split, distress)) END AS class_weight,
       z[1] AS z_ret_7d, z[2] AS z_ret_30d, z[3] AS z_vol_30d, z[4] AS z_mom_30d, z[5] AS z_mdd_90d,
       z[6] AS z_gdp_growth, z[7] AS z_inflation,
       z[8] AS z_news_sent_mean, z[9] AS z_news_sent_count, z[10] AS z_news_sent_neg_rate
FROM scaled
