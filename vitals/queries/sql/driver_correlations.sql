WITH links AS (
    SELECT outcome, unnest(drivers) AS driver
    FROM (
        VALUES
            ('wake_up_glucose', ['sugar', 'carbs', 'calories_consumed_snacks']),
            ('body_fat', ['calories_net', 'fat']),
            ('recovery_score', ['average_stress_level']),
            ('training_load', ['strength_minutes', 'duration', 'protein']),
            ('predicted_marathon', ['distance', 'elevation_gain', 'atl'])
    ) AS t (outcome, drivers)
), measured AS (
    SELECT user_id, date, metric, x
    FROM integrated_daily UNPIVOT (
        x FOR metric IN (
            wake_up_glucose, sugar, carbs, calories_consumed_snacks, body_fat, calories_net, fat, recovery_score,
            average_stress_level, training_load, strength_minutes, duration, protein, predicted_marathon, distance,
            elevation_gain, atl
        )
    )
    WHERE metric <> 'predicted_marathon' OR x <> 0
), causes AS (
    SELECT *, unnest([0, 1]) AS lag_days FROM measured JOIN links ON driver = metric
)
SELECT c.user_id, outcome, driver, lag_days, count(*) AS pairs,
    if(count(DISTINCT c.x) > 1 AND count(DISTINCT e.x) > 1, corr(c.x, e.x), NULL) AS r
FROM causes c
JOIN measured e ON e.user_id = c.user_id AND e.metric = outcome AND e.date = c.date + lag_days
GROUP BY c.user_id, outcome, driver, lag_days
HAVING count(*) >= 3
