WITH versions AS (
    SELECT user_id, date, false AS is_new, COLUMNS(* EXCLUDE (user_id, date))::VARCHAR FROM earlier.integrated_daily
    UNION ALL
    SELECT user_id, date, true, COLUMNS(* EXCLUDE (user_id, date))::VARCHAR FROM integrated_daily
), cells AS (
    SELECT user_id, date, name, max(x) FILTER (is_new) IS DISTINCT FROM max(x) FILTER (NOT is_new) AS differs,
        CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END AS change
    FROM versions UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (user_id, date, is_new))))
    GROUP BY user_id, date, name
)
SELECT user_id, date, change, list(name ORDER BY name) AS changed_columns
FROM cells
WHERE differs
GROUP BY user_id, date, change
