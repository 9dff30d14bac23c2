-- The six key indicators on each row of a person's overview window, with their display text.
WITH six_weeks AS (
    SELECT * FROM dashboard_daily
    QUALIFY date >= max(date) OVER (PARTITION BY user_id) - 42
        AND row_number() OVER (PARTITION BY user_id ORDER BY date DESC) <= 42
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date) AS place, count(*) OVER (PARTITION BY user_id) AS n
    FROM six_weeks
)
SELECT user_id, date, place, n, ((place - 1) // 7)::INT AS week, metric, value,
    CASE
        WHEN value IS NULL OR value = 0 THEN 'N/A'
        WHEN metric = 'predicted_marathon' THEN printf('%dh%02d', value::BIGINT // 3600, value::BIGINT // 60 % 60)
        WHEN metric = 'body_fat' THEN printf('%.1f%%', value)
        WHEN metric = 'ctl' THEN printf('%.1f', value)
        ELSE printf('%.0f', value)
    END AS value_text
FROM placed UNPIVOT INCLUDE NULLS (
    value FOR metric IN (sleep_score_performance, recovery_score, wake_up_glucose, body_fat, ctl, predicted_marathon)
)
