WITH roles AS (
    SELECT area, role, unnest(metrics) AS metric
    FROM (
        VALUES
            ('sleep', 'key', ['sleep_score_performance']),
            ('sleep', 'supporting', ['sleep_duration', 'sleep_score_efficiency', 'body_battery_highest_value']),
            ('sleep', 'driver', ['bed_full', 'read_bed', 'screen_bed']),
            ('recovery', 'key', ['recovery_score']),
            ('recovery', 'supporting', ['resting_hr', 'hrv', 'average_stress_level']),
            ('recovery', 'driver', ['alcohol', 'stretch']),
            ('glucose', 'key', ['wake_up_glucose']),
            ('glucose', 'supporting', ['mean_glucose', 'max_glucose', 'std_glucose']),
            ('glucose', 'driver', ['sugar', 'carbs']),
            ('body_composition', 'key', ['body_fat']),
            ('body_composition', 'supporting', ['weight', 'bmi']),
            ('body_composition', 'driver', ['calories_net', 'avoid_processed_foods', 'fat']),
            ('training', 'key', ['training_load']),
            ('training', 'supporting', ['ctl', 'atl', 'tsb']),
            ('training', 'driver', ['strength_minutes', 'duration', 'protein']),
            ('running', 'key', ['predicted_marathon']),
            ('running', 'supporting', ['vo2max', 'ctl', 'predicted_5k']),
            ('running', 'driver', ['distance', 'elevation_gain', 'atl'])
    ) AS t (area, role, metrics)
), last_month AS (
    SELECT i.*, d.bmi
    FROM integrated_daily i
    JOIN dashboard_daily d USING (user_id, date)
    WHERE date <= (SELECT today FROM period)
    QUALIFY date >= max(date) OVER (PARTITION BY user_id) - 30
), as_text AS (
    SELECT user_id, date, COLUMNS(* EXCLUDE (user_id, date))::VARCHAR FROM last_month
), measured AS (
    SELECT user_id, date, area, metric, role,
        CASE
            WHEN cell = 'Yes' THEN 1
            WHEN cell = 'No' THEN 0
            WHEN metric = 'vo2max' OR metric LIKE 'predicted%' THEN nullif(try_cast(cell AS DOUBLE), 0)
            ELSE try_cast(cell AS DOUBLE)
        END AS x
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR metric IN (COLUMNS(* EXCLUDE (user_id, date))))
    JOIN roles USING (metric)
)
SELECT user_id, area, metric, role, count(x) AS days, avg(x) AS mean, arg_max(x, date) AS latest,
    max(date) FILTER (x IS NOT NULL) AS latest_date
FROM measured
GROUP BY user_id, area, metric, role
