-- Each issuer's scores, leading explanation and newest headline, with the model's quality.
WITH trends AS (
    SELECT ticker, count(*) AS n_scores, min(score) AS min_score, max(score) AS max_score, max(date) AS last_date,
           arg_max(score, date) AS last_score
    FROM score_full_series
    GROUP BY ticker
), newest AS (
    SELECT ticker, title, published_utc, count(*) OVER (PARTITION BY ticker) AS n_headlines
    FROM recent_headlines
    QUALIFY rank = 1
)
SELECT ticker, coalesce(n_scores, 0) AS n_scores, min_score, max_score, last_date, last_score, feature AS top_feature,
       contribution AS top_contribution, coalesce(n_headlines, 0) AS n_headlines, title AS newest_title,
       published_utc AS newest_published_utc, auc, f1, precision, recall, accuracy
FROM issuers
LEFT JOIN trends USING (ticker)
LEFT JOIN (SELECT * FROM rank_contributions WHERE rank = 1) USING (ticker)
LEFT JOIN newest USING (ticker)
LEFT JOIN holdout_metrics ON true
