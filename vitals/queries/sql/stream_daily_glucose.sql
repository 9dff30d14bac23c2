SELECT user_id, date, count(*) AS readings, avg(glucose) AS mean_glucose, stddev_samp(glucose) AS std_glucose,
    max(glucose) AS max_glucose
FROM on_time_readings
GROUP BY user_id, date
