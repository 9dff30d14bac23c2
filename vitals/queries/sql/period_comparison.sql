WITH aged AS (
    SELECT *, max(date) OVER (PARTITION BY user_id) - date AS age FROM integrated_daily
)
SELECT user_id, block, metric, round(avg(x) FILTER (age <= 14), 6) + 0e0 AS value,
    round(avg(x) FILTER (age <= 14) - avg(x) FILTER (age BETWEEN 15 AND 44), 6) + 0e0 AS trend
FROM aged UNPIVOT INCLUDE NULLS (
    x FOR metric IN (
        ctl, tsb, atl, recovery_score, sleep_score_performance, average_stress_level, weight, calories_net, mean_glucose
    )
)
JOIN indicators USING (metric)
GROUP BY user_id, block, metric
