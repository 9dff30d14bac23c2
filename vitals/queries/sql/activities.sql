WITH renamed AS (
    SELECT seq, user_id, try_strptime(start_time_local, '%Y-%m-%d %H:%M:%S')::DATE AS date,
        coalesce(activity_type.type_key, 'unknown') AS type, duration, activity_training_load AS training_load,
        aerobic_training_effect AS aerobic_te, anaerobic_training_effect AS anaerobic_te, average_hr AS avg_hr, max_hr,
        avg_power, norm_power, intensity_factor, training_stress_score AS device_tss, distance, elevation_gain
    FROM workouts
    WHERE regexp_full_match(start_time_local, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
), filled AS (
    SELECT seq, user_id, date, type,
        if(isfinite(COLUMNS(* EXCLUDE (seq, user_id, date, type))), COLUMNS(* EXCLUDE (seq, user_id, date, type)), 0)
    FROM renamed
    WHERE date BETWEEN (SELECT first_day FROM period) AND (SELECT today FROM period)
)
SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY user_id, date, type, duration ORDER BY seq DESC) = 1
