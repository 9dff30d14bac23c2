WITH answers AS (
    SELECT user_id, seq, question_text AS question, try_strptime(cycle_start_time, '%Y-%m-%d %H:%M:%S') AS bed_time,
        bed_time::DATE - (hour(bed_time) < 12)::INT AS date,
        CASE WHEN answered_yes THEN 'Yes' WHEN NOT answered_yes THEN 'No' END AS answer
    FROM journal_export
    WHERE regexp_full_match(cycle_start_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND question_text IS NOT NULL
)
SELECT user_id, date,
    arg_min(answer, seq) FILTER (question = 'Avoid consuming processed foods?') AS avoid_processed_foods,
    arg_min(answer, seq) FILTER (question = 'Eat any food close to bedtime?') AS bed_full,
    arg_min(answer, seq) FILTER (question = 'Feeling sick or ill?') AS sick_or_ill,
    arg_min(answer, seq) FILTER (question = 'Have an injury or wound') AS injury,
    arg_min(answer, seq) FILTER (question = 'Have any alcoholic drinks?') AS alcohol,
    arg_min(answer, seq) FILTER (question = 'Read (non-screened device) while in bed?') AS read_bed,
    arg_min(answer, seq) FILTER (question = 'Spend time stretching?') AS stretch,
    arg_min(answer, seq) FILTER (question = 'Viewed a screen device in bed?') AS screen_bed
FROM answers
WHERE date IS NOT NULL
GROUP BY user_id, date
