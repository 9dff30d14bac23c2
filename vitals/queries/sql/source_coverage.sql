WITH ranges AS (
    SELECT user_id, table_name AS source, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
        list(date) AS dates
    FROM cleaned_dates
    LEFT JOIN profiles USING (user_id)
    WHERE table_name NOT IN ('meal_items', 'activities', 'glucose_readings')
        AND date >= coalesce(start_date, (SELECT first_day FROM period))
    GROUP BY user_id, table_name
)
SELECT * EXCLUDE (dates), last_date - first_date + 1 - days AS days_missing,
    ([d::DATE FOR d IN generate_series(first_date, last_date, INTERVAL 1 DAY) IF NOT list_contains(dates, d::DATE)])[:5]
        AS first_missing
FROM ranges
