WITH four_meals AS (
    SELECT DISTINCT user_id, date, unnest(['breakfast', 'lunch', 'dinner', 'snacks']) AS meal FROM meal_items
)
SELECT user_id, date, meal,
    round_even(coalesce(sum(COLUMNS('^(calories|carbs|fat|protein|sugar)$')), 0), 0)::BIGINT,
    coalesce(list(clean_name ORDER BY meal_pos, entry_pos) FILTER (clean_name IS NOT NULL), []) AS foods
FROM four_meals
LEFT JOIN meal_items USING (user_id, date, meal)
LEFT JOIN clean_food_names USING (food)
GROUP BY user_id, date, meal
