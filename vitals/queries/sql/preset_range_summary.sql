WITH aged AS (
    SELECT *, max(date) OVER (PARTITION BY user_id) - date AS age FROM integrated_daily
)
SELECT user_id, preset, metric, count(*) AS days, avg(x) AS mean, min(x) AS low, max(x) AS high,
    if(high = low, 1, high - low) AS span
FROM aged UNPIVOT (x FOR metric IN (sleep_score_performance, recovery_score, wake_up_glucose, body_fat, training_load))
JOIN (VALUES ('1W', 7), ('1M', 30), ('3M', 90), ('6M', 180), ('1Y', 365)) AS presets (preset, reach) ON age <= reach
GROUP BY user_id, preset, metric
