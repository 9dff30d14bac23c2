-- The newest version of each diary day in the period.
SELECT * RENAME (diary_date AS date)
FROM food_diaries
WHERE diary_date BETWEEN (SELECT first_day FROM period) AND (SELECT today FROM period)
QUALIFY row_number() OVER (PARTITION BY user_id, diary_date ORDER BY seq DESC) = 1
