WITH dated AS (
    SELECT * FROM cleaned_dates
    WHERE table_name IN ('sleep_recovery', 'journal_daily', 'glucose_readings', 'glucose_daily')
    UNION ALL SELECT 'integrated_daily', user_id, date FROM integrated_daily
), marked AS (
    SELECT *, date - (SELECT today FROM period) AS ahead FROM dated
)
SELECT user_id, table_name AS source, count(*) FILTER (ahead > 0) AS future_rows,
    count(DISTINCT date) FILTER (ahead > 0) AS future_days, min(date) FILTER (ahead > 0) AS first_future_date,
    max(date) AS last_future_date, max(ahead)::INT AS days_ahead, max(date) FILTER (ahead <= 0) AS last_valid_date
FROM marked
GROUP BY user_id, table_name
HAVING max(ahead) > 0
