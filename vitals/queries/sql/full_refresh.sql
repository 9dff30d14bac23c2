SELECT table_name, user_id, count(*) AS row_count, count(DISTINCT date) AS day_count, min(date) AS first_date,
    max(date) AS last_date
FROM stored_dates
GROUP BY table_name, user_id
