WITH days AS (
    SELECT user_id, date,
        [e.nutrition_information['calories burned'] FOR e IN exercises[1].entries] AS burned,
        map_from_entries([e FOR e IN map_entries(totals) IF isfinite(e.value)]) AS total,
        if(isfinite(goals['calories']), goals['calories'], NULL) AS goal,
        [if(len(m.entries) > 0 AND isfinite(m.totals['calories']), m.totals['calories'], 0) FOR m IN meals] AS by_meal
    FROM newest_diaries
    WHERE date < (SELECT today FROM period)
)
SELECT user_id, date, coalesce(list_sum([b FOR b IN burned IF isfinite(b)]), 0) AS calories_burned,
    total['carbohydrates'] AS carbs, total['fat'] AS fat, total['protein'] AS protein, total['sodium'] AS sodium,
    total['sugar'] AS sugar, total['calories'] AS calories_consumed, goal AS calories_goal,
    total['calories'] - goal AS calories_net,
    coalesce(by_meal[1], 0) AS calories_consumed_breakfast, coalesce(by_meal[2], 0) AS calories_consumed_lunch,
    coalesce(by_meal[3], 0) AS calories_consumed_dinner, coalesce(by_meal[4], 0) AS calories_consumed_snacks
FROM days
