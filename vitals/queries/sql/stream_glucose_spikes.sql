WITH high AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTES AS follows_pause
    FROM on_time_readings
    WHERE glucose > 140
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY ts) AS episode FROM high
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(glucose) AS peak_glucose
FROM numbered
GROUP BY user_id, episode
