SELECT user_id, date, block AS chart, metric, value,
    CASE metric
        WHEN 'recovery_score' THEN CASE WHEN value > 66 THEN 'green' WHEN value > 33 THEN 'yellow' ELSE 'red' END
        WHEN 'calories_net' THEN CASE WHEN value < 0 THEN 'green' WHEN value <= 150 THEN 'yellow' ELSE 'red' END
        WHEN 'mean_glucose' THEN CASE WHEN value < 90 THEN 'green' WHEN value <= 100 THEN 'yellow' ELSE 'red' END
    END AS colour
FROM integrated_daily UNPIVOT (
    value FOR metric IN (
        ctl, atl, tsb, recovery_score, sleep_score_performance, average_stress_level, calories_net, mean_glucose
    )
)
JOIN indicators USING (metric)
