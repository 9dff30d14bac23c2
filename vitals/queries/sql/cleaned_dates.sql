-- The person and date of every row of the ten cleaned tables.
SELECT 'body_daily' AS table_name, user_id, date FROM body_daily
UNION ALL SELECT 'meal_items', user_id, date FROM meal_items
UNION ALL SELECT 'nutrition_daily', user_id, date FROM nutrition_daily
UNION ALL SELECT 'activities', user_id, date FROM activities
UNION ALL SELECT 'wellness_daily', user_id, date FROM wellness_daily
UNION ALL SELECT 'training_load', user_id, date FROM training_load
UNION ALL SELECT 'sleep_recovery', user_id, date FROM sleep_recovery
UNION ALL SELECT 'journal_daily', user_id, date FROM journal_daily
UNION ALL SELECT 'glucose_readings', user_id, date FROM glucose_readings
UNION ALL SELECT 'glucose_daily', user_id, date FROM glucose_daily
