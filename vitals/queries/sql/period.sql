-- The default period.
SELECT DATE '2024-06-30' AS today, DATE '2024-03-16' AS first_day, DATE '2024-03-23' AS first_glucose_day
