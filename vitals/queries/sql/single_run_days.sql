WITH newest AS (
    SELECT *, try_strptime(start_time_local, '%Y-%m-%d %H:%M:%S') AS started, started::DATE AS date
    FROM workouts
    QUALIFY row_number() OVER (PARTITION BY user_id, activity_id ORDER BY seq DESC) = 1
), only_entries AS (
    SELECT user_id, workout_day AS date, tss FROM workout_log
    QUALIFY count(*) OVER (PARTITION BY user_id, workout_day) = 1
), runs AS (
    SELECT user_id, activity_id, date, started, seq,
        [distance, elevation_gain, average_speed, max_speed, calories, average_hr, tss] AS raw_measures,
        [if(isfinite(x), x, NULL) FOR x IN raw_measures] AS measures,
        list_count(measures) = 7 AS complete
    FROM newest
    JOIN only_entries USING (user_id, date)
    WHERE activity_type.type_key IN ('running', 'trail_running')
        AND regexp_full_match(start_time_local, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
)
SELECT user_id, activity_id, date, measures[1] AS distance, measures[2] AS elevation_gain, measures[3] AS average_speed,
    measures[4] AS max_speed, measures[5] AS calories, measures[6] AS average_hr, measures[7] AS tss,
    CASE WHEN complete
        THEN if(row_number() OVER (peers ORDER BY started, seq) <= 0.8 * count(*) OVER peers, 'train', 'test')
    END AS split
FROM runs
WINDOW peers AS (PARTITION BY user_id, complete)
