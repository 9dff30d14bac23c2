WITH carried AS (
    SELECT * REPLACE (
        coalesce(
            arg_max(vo2max, date) FILTER (distance > 0 AND isfinite(vo2max)) OVER (PARTITION BY user_id ORDER BY date),
            vo2max
        ) AS vo2max
    )
    FROM wellness_observed
)
SELECT user_id, date,
    if(isfinite(COLUMNS('_stress_')), COLUMNS('_stress_'), 0),
    stress_qualifier,
    CASE WHEN isfinite(COLUMNS('body_|predicted_|vo2max|training_load|device_tss|duration|distance|elevation|strength'))
        THEN COLUMNS('body_|predicted_|vo2max|training_load|device_tss|duration|distance|elevation|strength')
        ELSE 0
    END
FROM carried
