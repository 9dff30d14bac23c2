SELECT user_id, category, count(*) AS days, avg(tss - label_tss) AS bias, avg(abs(tss - label_tss)) AS mae,
    sqrt(avg((tss - label_tss) ** 2)) AS rmse,
    100 * avg((round(abs(tss - label_tss), 6) > round(0.1e0 * label_tss, 6))::INT) AS large_error_pct
FROM stress_model_features
JOIN daily_stress_score USING (user_id, date, category)
GROUP BY user_id, category
