WITH sides AS (
    SELECT 'activities' AS table_name, true AS is_stored, user_id, date, t::VARCHAR AS content
    FROM refreshed.activities t
    UNION ALL SELECT 'activities', false, user_id, date, t::VARCHAR FROM activities t
    UNION ALL SELECT 'wellness_daily', true, user_id, date, t::VARCHAR FROM refreshed.wellness_daily t
    UNION ALL SELECT 'wellness_daily', false, user_id, date, t::VARCHAR FROM wellness_daily t
    UNION ALL SELECT 'sleep_recovery', true, user_id, date, t::VARCHAR FROM refreshed.sleep_recovery t
    UNION ALL SELECT 'sleep_recovery', false, user_id, date, t::VARCHAR FROM sleep_recovery t
)
SELECT table_name, user_id, date,
    CASE WHEN bool_and(is_stored) THEN 'extra' WHEN bool_or(is_stored) THEN 'stale' ELSE 'missing' END AS drift,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS rebuilt_rows
FROM sides
GROUP BY table_name, user_id, date
HAVING 2 * count(DISTINCT content) > count(*)
