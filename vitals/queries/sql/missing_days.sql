WITH present AS (
    SELECT user_id, table_name AS source, date
    FROM cleaned_dates
    WHERE table_name IN ('sleep_recovery', 'nutrition_daily', 'wellness_daily', 'body_daily')
), absent AS (
    SELECT user_id, source, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM present
    GROUP BY user_id, source
    EXCEPT
    SELECT * FROM present
), runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY user_id, source ORDER BY date))::INT AS run FROM absent
)
SELECT user_id, source, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days
FROM runs
GROUP BY user_id, source, run
