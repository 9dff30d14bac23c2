WITH weeks AS (
    SELECT user_id, metric, week, round(avg(value), 6) AS week_mean,
        round(week_mean - lag(week_mean) OVER (PARTITION BY user_id, metric ORDER BY week), 6) AS change
    FROM overview_values
    WHERE value IS NOT NULL
    GROUP BY user_id, metric, week
)
SELECT *, if(metric IN ('body_fat', 'wake_up_glucose', 'predicted_marathon'), change < 0, change > 0) AS improved,
    if(change > 0 OR (change = 0 AND metric IN ('body_fat', 'predicted_marathon')), '+', '-') || CASE
        WHEN metric = 'predicted_marathon' THEN if(change = 0, 'N/A', round_even(abs(change) / 60, 0)::BIGINT || 'min')
        ELSE printf('%.1f', round_even(abs(change) * 10, 0) / 10) || if(metric = 'body_fat', '%', '')
    END AS change_text
FROM weeks
