WITH cuts AS (
    SELECT user_id, max(date) AS cut FROM earlier.meal_items GROUP BY user_id
)
SELECT t.*, 1 AS loaded_run FROM earlier.meal_items t JOIN cuts USING (user_id) WHERE date < cut
UNION ALL
SELECT t.*, 2 FROM meal_items t LEFT JOIN cuts USING (user_id) WHERE cut IS NULL OR date >= cut
