WITH cuts AS (
    SELECT user_id, max(date) - 7 AS cut FROM earlier.activities GROUP BY user_id
)
SELECT t.*, 1 AS loaded_run FROM earlier.activities t JOIN cuts USING (user_id) WHERE date < cut
UNION ALL
SELECT t.*, 2 FROM activities t LEFT JOIN cuts USING (user_id) WHERE cut IS NULL OR date >= cut
