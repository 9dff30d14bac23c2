WITH supplies (feed, table_name, lookback) AS (
    VALUES ('workouts', 'activities', 7), ('workouts', 'wellness_daily', 7), ('watch_days', 'wellness_daily', 7),
        ('food_diaries', 'meal_items', 0), ('food_diaries', 'nutrition_daily', 0),
        ('sleeps', 'sleep_recovery', 7), ('recoveries', 'sleep_recovery', 7)
), marks AS (
    SELECT user_id, table_name, max(date) AS mark FROM earlier.cleaned_dates GROUP BY ALL
), nights AS (
    SELECT user_id, sleep_id, max(local_start::DATE + (local_start::TIME > TIME '20:00:00')::INT) AS date
    FROM sleep_times
    GROUP BY ALL
), dated AS (
    SELECT 'workouts' AS feed, seq, user_id, try_strptime(start_time_local, '%Y-%m-%d %H:%M:%S')::DATE AS date
    FROM workouts
    WHERE regexp_full_match(start_time_local, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    UNION SELECT 'watch_days', seq, user_id, calendar_date FROM watch_days
    UNION SELECT 'food_diaries', seq, user_id, diary_date FROM food_diaries
    UNION SELECT 'sleeps', seq, user_id, date FROM sleeps JOIN nights USING (user_id, sleep_id)
    UNION SELECT 'recoveries', seq, user_id, date FROM recoveries JOIN nights USING (user_id, sleep_id)
)
SELECT feed, seq, user_id, date, min(coalesce(mark - lookback, (SELECT first_day FROM period))) AS cut
FROM dated
JOIN supplies USING (feed)
LEFT JOIN marks USING (user_id, table_name)
GROUP BY feed, seq, user_id, date
HAVING date >= cut
