WITH counts AS (
    SELECT user_id, count(*) AS days, count(COLUMNS(* EXCLUDE (user_id, date))) FROM dashboard_daily GROUP BY user_id
)
SELECT user_id, column_name, filled, days, 100 * filled / days AS filled_pct
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (user_id, days))))
WHERE filled > 0
