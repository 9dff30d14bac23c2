SELECT user_id, count(DISTINCT date) AS days, count(*) FILTER (severity = 'error') AS errors,
    count(*) FILTER (severity = 'warning') AS warnings, errors = 0 AS passed
FROM training_load
LEFT JOIN load_findings USING (user_id, date)
GROUP BY user_id
