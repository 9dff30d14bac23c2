WITH texts AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY date) + 1)::INT AS sheet_row,
        coalesce(regexp_replace(COLUMNS(* EXCLUDE (user_id))::VARCHAR, '^-0\.0$', '0.0'), '')
    FROM dashboard_daily
)
SELECT user_id, sheet_row, [*COLUMNS(* EXCLUDE (user_id, sheet_row))] AS cells FROM texts
UNION ALL
SELECT user_id, 1, json_keys(to_json(t))[3:] FROM texts t WHERE sheet_row = 2
