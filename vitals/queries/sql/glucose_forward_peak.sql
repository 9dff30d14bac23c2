SELECT seq, user_id, ts, glucose,
    max(glucose) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 2 HOURS FOLLOWING)
        AS max_glucose_2h
FROM glucose_readings
