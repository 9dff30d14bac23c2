WITH pairs AS (
    SELECT user_id, outcome, y, ((epoch(sleep_time::TIME) + 43200) % 86400) / 3600 AS x
    FROM integrated_daily UNPIVOT (y FOR outcome IN (sleep_score_performance, sleep_duration, sleep_score_efficiency))
    WHERE sleep_time IS NOT NULL
)
SELECT user_id, outcome, count(*) AS nights, median(x) AS usual_bedtime,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS change_per_hour,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS r
FROM pairs
GROUP BY user_id, outcome
HAVING count(*) >= 3
