SELECT n.*, bool_or(n.tss IS DISTINCT FROM o.tss) OVER (PARTITION BY user_id ORDER BY date) AS replayed
FROM training_load n
LEFT JOIN earlier.daily_stress_score o USING (user_id, date)
