WITH zones AS (
    SELECT user_id, date, count(*) AS readings, max(glucose) AS peak_glucose,
        count(*) FILTER (glucose > 140) AS high_readings, count(*) FILTER (glucose < 100) AS low_readings
    FROM glucose_readings
    GROUP BY user_id, date
), days AS (
    SELECT *, (sleep_duration * 3600)::BIGINT AS slept FROM integrated_daily WHERE mean_glucose IS NOT NULL
)
SELECT user_id, date, (row_number() OVER (PARTITION BY user_id ORDER BY date DESC))::INT AS day_rank, mean_glucose,
    CASE WHEN mean_glucose < 0 OR mean_glucose >= 100 THEN 'red' WHEN mean_glucose < 95 THEN 'green' ELSE 'yellow' END
        AS status,
    printf('%s: %.1f %s', date::VARCHAR, mean_glucose, status) AS label,
    readings, peak_glucose, high_readings, low_readings,
    date - (sleep_time > '20:00:00')::INT + sleep_time::TIME AS sleep_start,
    sleep_start + to_seconds(slept) AS sleep_end,
    sleep_start + to_milliseconds(slept * 500) AS sleep_mid,
    printf('%dh %dm', slept // 3600, slept // 60 % 60) AS sleep_text
FROM days
JOIN zones USING (user_id, date)
