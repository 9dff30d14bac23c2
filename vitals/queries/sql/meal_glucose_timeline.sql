SELECT user_id, ts, seq AS reading_seq, glucose, meal_seq, carbs, sugar, fiber, fat, protein
FROM glucose_readings
FULL JOIN clean_meals USING (user_id, ts)
