WITH ranges (report, first_day, last_day) AS (
    VALUES ('range', DATE '2024-04-20', DATE '2024-05-19'), ('day', DATE '2024-06-12', DATE '2024-06-12')
), measured AS (
    SELECT user_id, date, count(*) AS readings, max(glucose) AS peak_glucose
    FROM glucose_readings
    GROUP BY user_id, date
), eaten AS (
    SELECT user_id, date, count(*) AS entries, sum(calories) AS calories FROM meal_items GROUP BY user_id, date
), every_day AS (
    SELECT user_id, date, ctl, atl, tsb, recovery_score, sleep_score_performance, average_stress_level, calories_net,
        mean_glucose, sleep_time, sleep_duration, coalesce(readings, 0) AS readings, peak_glucose,
        coalesce(entries, 0) AS food_entries, coalesce(calories, 0) AS food_calories
    FROM integrated_daily
    FULL JOIN measured USING (user_id, date)
    FULL JOIN eaten USING (user_id, date)
)
SELECT report, every_day.*
FROM every_day
JOIN ranges ON date BETWEEN first_day AND last_day
