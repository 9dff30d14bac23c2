SELECT meal_seq, m.user_id, m.ts, count(r.seq) AS readings, max(glucose) AS peak_glucose,
    first(r.ts ORDER BY glucose DESC, r.ts) AS peak_ts
FROM clean_meals m
LEFT JOIN glucose_readings r ON r.user_id = m.user_id AND r.ts BETWEEN m.ts AND m.ts + INTERVAL 2 HOURS
GROUP BY meal_seq, m.user_id, m.ts
