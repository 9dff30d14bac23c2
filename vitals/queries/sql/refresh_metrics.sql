WITH extents AS (
    SELECT table_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM stored_dates
    GROUP BY table_name
), filled AS (
    SELECT 'integrated_daily' AS table_name, subject, days
    FROM (SELECT count(COLUMNS(* EXCLUDE (user_id, date))) FROM integrated_daily) UNPIVOT (days FOR subject IN (*))
    UNION ALL
    SELECT 'dashboard_daily', subject, days
    FROM (SELECT count(COLUMNS(* EXCLUDE (user_id, date))) FROM dashboard_daily) UNPIVOT (days FOR subject IN (*))
), rules AS (
    SELECT unnest([
        'negative_tss', 'negative_ctl', 'negative_atl', 'high_tss', 'high_ctl', 'high_atl', 'tsb_jump', 'missing_day'
    ]) AS rule
), measures AS (
    SELECT table_name, 'filled' AS measure, subject, days FROM filled
    UNION ALL
    SELECT 'training_load', 'breaches', rule, count(date) FROM rules LEFT JOIN load_findings USING (rule) GROUP BY rule
)
SELECT table_name, measure, subject, days, coalesce(row_count, 0) AS row_count, first_date, last_date
FROM measures
LEFT JOIN extents USING (table_name)
