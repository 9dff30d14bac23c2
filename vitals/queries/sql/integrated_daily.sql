WITH habits AS (
    SELECT user_id, date,
        CASE
            WHEN regexp_matches(lower(COLUMNS(* EXCLUDE (user_id, date, source))), '^(yes|true$)') THEN 'Yes'
            WHEN regexp_matches(lower(COLUMNS(* EXCLUDE (user_id, date, source))), '^(no|false$)') THEN 'No'
        END
    FROM journal_daily
), joined AS (
    SELECT * EXCLUDE (sleep_id, device_tss)
    FROM training_load
    FULL JOIN sleep_recovery USING (user_id, date)
    FULL JOIN nutrition_daily USING (user_id, date)
    FULL JOIN glucose_daily USING (user_id, date)
    FULL JOIN wellness_daily USING (user_id, date)
    FULL JOIN habits USING (user_id, date)
    FULL JOIN body_daily USING (user_id, date)
), filled AS (
    SELECT * FROM joined WHERE concat(*COLUMNS(* EXCLUDE (user_id, date))) <> ''
)
SELECT user_id, date, tss, ctl, atl, tsb, sleep_time,
    round_even(COLUMNS('^sleep_score_'), 0),
    round_even(COLUMNS('^sleep_(duration|rem|deep|light|awake)$') * 100, 0) / 100,
    round_even(COLUMNS('^(recovery_score|resting_hr|hrv)$'), 0),
    round_even(COLUMNS('^(spo2|skin_temp)$') * 10, 0) / 10,
    calories_burned,
    round_even(COLUMNS('^(carbs|fat|protein|sodium|sugar|calories_(consumed.*|goal|net))$'), 0),
    round_even(round(COLUMNS('_glucose$'), 9), 0),
    average_stress_level,
    round_even(COLUMNS('_stress_percentage$') * 10, 0) / 10,
    stress_qualifier,
    round_even(COLUMNS('^body_battery_'), 0),
    COLUMNS('^predicted_'), vo2max,
    round_even(COLUMNS('^(training_load|duration)$'), 0),
    distance, elevation_gain,
    round_even(strength_minutes, 0) AS strength_minutes,
    avoid_processed_foods, bed_full, sick_or_ill, injury, alcohol, read_bed, stretch, screen_bed,
    round_even(COLUMNS('^(weight|body_fat)$') * 10, 0) / 10
FROM filled
LEFT JOIN profiles USING (user_id)
WHERE date >= coalesce(start_date, (SELECT first_day FROM period))
