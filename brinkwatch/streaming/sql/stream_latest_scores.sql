-- Each ticker's latest factors and score.
SELECT ticker, date, price, ret_7d, ret_30d, vol_30d, mdd_90d, score
FROM latest_explanations JOIN build_features USING (ticker, date)
