WITH logged AS (
    SELECT user_id, date, (generate_subscripts(meals, 1) - 1)::INT AS meal_pos, unnest(meals) AS m FROM newest_diaries
), entries AS (
    SELECT user_id, date, meal_pos, (generate_subscripts(m.entries, 1) - 1)::INT AS entry_pos, m.name AS meal,
        unnest(m.entries) AS e
    FROM logged
), amounts AS (
    SELECT * EXCLUDE (e), e.name AS food,
        if(regexp_full_match(e.quantity, '-?\d+(\.\d+)?'), try_cast(e.quantity AS DOUBLE), NULL) AS quant,
        e.nutrition_information['calories'] AS calories, e.nutrition_information['carbohydrates'] AS carbs,
        e.nutrition_information['fat'] AS fat, e.nutrition_information['protein'] AS protein,
        e.nutrition_information['sodium'] AS sodium, e.nutrition_information['sugar'] AS sugar
    FROM entries
)
SELECT user_id, date, meal_pos, entry_pos, meal, food, quant,
    if(isfinite(calories), calories, NULL) AS calories, if(isfinite(carbs), carbs, NULL) AS carbs,
    if(isfinite(fat), fat, NULL) AS fat, if(isfinite(protein), protein, NULL) AS protein,
    if(isfinite(sodium), sodium, NULL) AS sodium, if(isfinite(sugar), sugar, NULL) AS sugar
FROM amounts
