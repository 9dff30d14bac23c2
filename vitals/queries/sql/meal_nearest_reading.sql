WITH candidates AS (
    SELECT meal_seq, m.user_id, m.ts AS meal_ts, unnest([b.ts, a.ts]) AS ts
    FROM clean_meals m
    ASOF LEFT JOIN glucose_readings b ON b.user_id = m.user_id AND b.ts <= m.ts
    ASOF LEFT JOIN glucose_readings a ON a.user_id = m.user_id AND a.ts >= m.ts
)
SELECT meal_seq, user_id, meal_ts AS ts, r.seq AS reading_seq, r.ts AS reading_ts, glucose,
    date_sub('second', meal_ts, r.ts) AS gap_seconds
FROM candidates
LEFT JOIN glucose_readings r USING (user_id, ts)
QUALIFY row_number() OVER (
    PARTITION BY meal_seq ORDER BY abs(epoch_us(r.ts) - epoch_us(meal_ts)), r.ts, if(r.ts <= meal_ts, -r.seq, r.seq)
) = 1
