SELECT seq, user_id, ts::DATE AS date, strftime(ts, '%H:%M:%S') AS time, glucose, ts
FROM glucose_lines
WHERE ts >= (SELECT first_glucose_day FROM period) AND glucose IS NOT NULL
