WITH waking AS (
    SELECT user_id, local_end::DATE AS date, min(local_end) AS woke FROM newest_sleeps WHERE NOT nap GROUP BY ALL
)
SELECT user_id, date, avg(glucose) AS mean_glucose, stddev_samp(glucose) AS std_glucose, max(glucose) AS max_glucose,
    first(glucose ORDER BY ts, seq) AS wake_up_glucose
FROM glucose_readings
JOIN waking USING (user_id, date)
WHERE ts >= woke
GROUP BY user_id, date
