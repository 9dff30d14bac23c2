-- The person and date of every row of the twelve tables.
SELECT * FROM cleaned_dates
UNION ALL SELECT 'integrated_daily', user_id, date FROM integrated_daily
UNION ALL SELECT 'dashboard_daily', user_id, date FROM dashboard_daily
