-- The meals with a reading within a quarter of an hour, and the rise from it to the two-hour peak.
SELECT m.user_id, meal_seq, m.ts, dish, n.glucose, max_glucose_2h, max_glucose_2h - n.glucose AS rise
FROM clean_meals m
JOIN meal_nearest_reading n USING (meal_seq)
JOIN glucose_forward_peak p ON p.seq = n.reading_seq
WHERE gap_seconds BETWEEN -900 AND 900
