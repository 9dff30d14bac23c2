WITH scores AS (
    SELECT user_id, workout_day AS date, sum(tss) AS label_tss FROM workout_log WHERE isfinite(tss) GROUP BY ALL
)
SELECT * EXCLUDE (avg_hr_with_zeros) FROM training_days JOIN scores USING (user_id, date)
