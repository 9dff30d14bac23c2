-- The load table has no gaps by construction, so no missing day is stated here.
WITH checked AS (
    SELECT *, round(tsb - lag(tsb) OVER (PARTITION BY user_id ORDER BY date), 1) AS jump FROM training_load
)
SELECT user_id, date,
    CASE WHEN metric = 'jump' THEN 'tsb_jump' WHEN value < 0 THEN 'negative_' || metric ELSE 'high_' || metric END
        AS rule,
    if(rule LIKE 'negative%', 'error', 'warning') AS severity, value
FROM checked UNPIVOT (value FOR metric IN (tss, ctl, atl, jump))
WHERE value < if(metric = 'jump', -30, 0) OR value > MAP {'tss': 400, 'ctl': 150, 'atl': 200, 'jump': 30}[metric]
