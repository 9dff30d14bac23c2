-- The timed meals from the first glucose day on, without non-finite amounts.
SELECT seq AS meal_seq, user_id, ts, dish,
    if(isfinite(COLUMNS('carbs|sugar|fiber|fat|protein')), COLUMNS('carbs|sugar|fiber|fat|protein'), NULL)
FROM timed_meals
WHERE ts >= (SELECT first_glucose_day FROM period)
