WITH newest AS (
    SELECT *, lag(value, 7) OVER (card ORDER BY date) AS previous,
    min(value) OVER card AS low, max(value) OVER card AS high
    FROM overview_values
    WINDOW card AS (PARTITION BY user_id, metric)
    QUALIFY place = n
)
SELECT user_id, metric, value AS latest,
    if(n >= 9 AND value IS NOT NULL AND previous <> 0, ((value - previous) / abs(previous)) * 100, 0) AS change_pct,
    CASE WHEN change_pct > 2 THEN 'up' WHEN change_pct < -2 THEN 'down' ELSE 'flat' END AS direction,
    low, high, value_text
FROM newest
