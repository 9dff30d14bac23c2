WITH answers AS (
    SELECT user_id, date + 1 AS date, habit, answer,
        CASE
            WHEN habit IN ('alcohol', 'stretch') THEN 'recovery_score'
            WHEN habit = 'avoid_processed_foods' THEN 'body_fat'
            ELSE 'sleep_score_performance'
        END AS outcome
    FROM integrated_daily UNPIVOT (
        answer FOR habit IN (bed_full, read_bed, screen_bed, alcohol, stretch, avoid_processed_foods)
    )
), outcomes AS (
    SELECT user_id, date, outcome, x
    FROM integrated_daily UNPIVOT (x FOR outcome IN (sleep_score_performance, recovery_score, body_fat))
)
SELECT user_id, habit, outcome,
    count(*) FILTER (answer = 'Yes') AS yes_days, count(*) FILTER (answer = 'No') AS no_days,
    avg(x) FILTER (answer = 'Yes') AS yes_mean, avg(x) FILTER (answer = 'No') AS no_mean, yes_mean - no_mean AS effect
FROM answers
JOIN outcomes USING (user_id, date, outcome)
GROUP BY user_id, habit, outcome
