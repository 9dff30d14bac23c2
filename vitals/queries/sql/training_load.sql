WITH RECURSIVE exact AS (
    (
        SELECT user_id, date, tss, tss AS fitness, tss AS fatigue
        FROM daily_stress_score
        QUALIFY date = min(date) OVER (PARTITION BY user_id)
    )
    UNION ALL
    SELECT s.user_id, s.date, s.tss,
        exp(-1 / 42) * e.fitness + (1 - exp(-1 / 42)) * s.tss, exp(-1 / 7) * e.fatigue + (1 - exp(-1 / 7)) * s.tss
    FROM exact e
    JOIN daily_stress_score s ON s.user_id = e.user_id AND s.date = e.date + 1
)
SELECT user_id, date, tss, round_even(fitness * 10, 0) / 10 AS ctl, round_even(fatigue * 10, 0) / 10 AS atl,
    round_even((fitness - fatigue) * 10, 0) / 10 + 0e0 AS tsb
FROM exact
