WITH current_people AS (
    SELECT user_id FROM glucose_export WHERE landed_at::DATE = (SELECT today FROM period)
), cuts AS (
    SELECT user_id, if(user_id IN (SELECT user_id FROM current_people), max(date), DATE 'infinity') AS cut
    FROM earlier.glucose_daily
    GROUP BY user_id
)
SELECT t.*, 1 AS loaded_run FROM earlier.glucose_daily t JOIN cuts USING (user_id) WHERE date < cut
UNION ALL
SELECT t.*, 2 FROM glucose_daily t LEFT JOIN cuts USING (user_id) WHERE cut IS NULL OR date >= cut
