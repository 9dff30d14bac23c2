WITH wanted AS (
    SELECT user_id,
        unnest(['activities', 'wellness_daily', 'sleep_recovery', 'meal_items', 'nutrition_daily', 'glucose_daily'])
            AS table_name,
        unnest([7, 7, 7, 0, 0, 0]) AS lookback
    FROM profiles
)
SELECT user_id, table_name, max(date) AS mark,
    coalesce(mark - lookback, (SELECT first_day FROM period)) AS reload_from,
    ((SELECT today FROM period) - mark)::INT AS days_behind
FROM wanted
LEFT JOIN cleaned_dates USING (user_id, table_name)
GROUP BY user_id, table_name, lookback
