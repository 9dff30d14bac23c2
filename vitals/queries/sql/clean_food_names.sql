WITH foods AS (
    SELECT food, split_part(food, ',', 1) AS head,
        regexp_replace(
            if(contains(head, ' - '), split_part(head, ' - ', 2), head),
            '[^A-Za-zñÑáéíóúÁÉÍÓÚ\t-\r\x85\pZ]', '', 'g'
        ) AS letters,
        count(*) AS entries, count(DISTINCT user_id) AS users
    FROM meal_items
    WHERE food IS NOT NULL
    GROUP BY food
)
SELECT food, upper(letters[:1]) || lower(letters[2:]) AS clean_name, entries, users FROM foods
