SELECT meal_seq, m.user_id, m.ts, sugar, fiber, fat, protein, carbs - sugar - fiber AS starch, n.glucose, max_glucose_2h
FROM clean_meals m
JOIN meal_nearest_reading n USING (meal_seq)
JOIN glucose_forward_peak p ON p.seq = n.reading_seq
WHERE carbs + sugar + fiber + fat + protein IS NOT NULL
