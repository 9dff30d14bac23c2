WITH times AS (
    SELECT 'workouts' AS table_name, seq, user_id, start_time_local AS text FROM workouts
    UNION ALL SELECT 'journal_export', seq, user_id, cycle_start_time FROM journal_export
    UNION ALL SELECT 'sleeps', seq, user_id, unnest([start_utc, end_utc]) FROM sleeps
), reasons AS (
    SELECT table_name, seq, user_id, 'bad_time' AS reason
    FROM times
    WHERE try_strptime(replace(text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL OR NOT regexp_full_match(
        text, if(table_name = 'sleeps', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    )
    UNION ALL SELECT 'glucose_export', seq, user_id, 'bad_time' FROM glucose_lines WHERE ts IS NULL
    UNION ALL SELECT 'watch_days', seq, user_id, 'bad_time' FROM watch_days WHERE calendar_date IS NULL
    UNION ALL SELECT 'food_diaries', seq, user_id, 'bad_time' FROM food_diaries WHERE diary_date IS NULL
    UNION ALL SELECT 'timed_meals', seq, user_id, 'bad_time' FROM timed_meals WHERE ts IS NULL
    UNION ALL SELECT 'sleeps', seq, user_id, 'bad_offset' FROM sleeps
        WHERE regexp_full_match(timezone_offset, 'Z|[+-]([01]\d|2[0-3]):[0-5]\d') IS NOT TRUE
    UNION ALL SELECT 'glucose_export', seq, user_id, 'no_value' FROM glucose_lines WHERE glucose IS NULL
    UNION ALL SELECT 'watch_days', seq, user_id, 'no_value' FROM watch_days WHERE stats IS NULL
    UNION ALL SELECT 'journal_export', seq, user_id, 'no_value' FROM journal_export
        WHERE question_text IS NULL OR answered_yes IS NULL
    UNION ALL SELECT 'timed_meals', seq, user_id, 'no_value' FROM timed_meals
        WHERE len([x FOR x IN [carbs, sugar, fiber, fat, protein] IF isfinite(x)]) < 5
    UNION ALL SELECT 'recoveries', seq, user_id, 'no_sleep' FROM recoveries ANTI JOIN sleeps USING (user_id, sleep_id)
)
SELECT * FROM reasons
QUALIFY row_number() OVER (
    PARTITION BY table_name, seq ORDER BY list_position(['bad_time', 'bad_offset', 'no_value', 'no_sleep'], reason)
) = 1
