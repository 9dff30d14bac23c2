WITH nights AS (
    SELECT user_id, date - (sleep_time > '20:00:00')::INT + sleep_time::TIME AS fell_asleep,
        fell_asleep + to_seconds(round_even(sleep_duration * 3600, 0)) AS woke
    FROM sleep_recovery
    WHERE sleep_duration >= 0
)
SELECT seq, r.user_id, date, ts, glucose,
    CASE WHEN glucose > 140 THEN 'red' WHEN glucose < 100 THEN 'green' ELSE 'neutral' END AS zone,
    bool_or(ts >= fell_asleep AND ts <= woke) AS asleep
FROM glucose_readings r
LEFT JOIN nights n ON n.user_id = r.user_id AND date BETWEEN fell_asleep::DATE AND woke::DATE
GROUP BY seq, r.user_id, date, ts, glucose
