WITH newest AS (
    SELECT user_id, calendar_date AS date, seq, stats.*
    FROM watch_days
    WHERE calendar_date IS NOT NULL AND stats IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, calendar_date ORDER BY seq DESC) = 1
)
SELECT user_id, date, seq, if(isfinite(COLUMNS('_stress_')), COLUMNS('_stress_'), NULL), stress_qualifier,
    if(isfinite(COLUMNS('^body_battery_')), COLUMNS('^body_battery_'), NULL)
FROM newest
