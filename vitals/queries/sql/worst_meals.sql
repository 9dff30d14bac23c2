SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY rise DESC, max_glucose_2h DESC, meal_seq))::INT AS meal_rank,
    * EXCLUDE (user_id)
FROM meal_rises
QUALIFY meal_rank <= 10
