-- The category and totals of each day with a workout.
SELECT user_id, date,
    CASE
        WHEN list_has_any(list(type), ['running', 'trail_running']) THEN 'running'
        WHEN list_contains(list(type), 'strength_training') THEN 'strength'
        ELSE 'other'
    END AS category,
    max(contains(type, 'trail_running')::INT) AS is_trail,
    sum(device_tss) AS device_tss, sum(training_load) AS training_load, sum(duration) AS duration,
    sum(aerobic_te) AS aerobic_te, sum(anaerobic_te) AS anaerobic_te,
    coalesce(avg(avg_hr) FILTER (avg_hr <> 0), 0) AS avg_hr, max(max_hr) AS max_hr, avg(avg_hr) AS avg_hr_with_zeros
FROM activities
GROUP BY user_id, date
