WITH stored AS (
    SELECT *, greatest(date - lag(date) OVER (PARTITION BY table_name, user_id ORDER BY date) - 1, 0) AS gap
    FROM refreshed.stored_dates
), wanted AS (
    SELECT user_id,
        unnest([
            'activities', 'wellness_daily', 'sleep_recovery', 'meal_items', 'nutrition_daily', 'glucose_daily',
            'body_daily', 'journal_daily', 'glucose_readings', 'training_load', 'integrated_daily', 'dashboard_daily'
        ]) AS table_name,
        unnest([7, 7, 7, 0, 0, 0]) AS lookback
    FROM (SELECT DISTINCT user_id FROM stored)
)
SELECT table_name, user_id, count(date) AS row_count, count(DISTINCT date) AS day_count, min(date) AS first_date,
    max(date) AS mark, coalesce(mark - first_date + 1 - day_count, 0) AS days_missing,
    count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0)::INT AS longest_gap,
    ((SELECT today FROM period) - mark)::INT AS days_behind,
    if(lookback IS NULL, NULL, coalesce(mark - lookback, (SELECT first_day FROM period))) AS reload_from
FROM wanted
LEFT JOIN stored USING (user_id, table_name)
GROUP BY table_name, user_id, lookback
