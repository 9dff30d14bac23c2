WITH calendar AS (
    SELECT user_id, unnest(generate_series(min(date), (SELECT today FROM period), INTERVAL 1 DAY))::DATE AS date
    FROM training_days
    GROUP BY user_id
), scored AS (
    SELECT *,
        CASE category
            WHEN 'running' THEN -15.4521e0 + 0.7234e0 * training_load + 0.0012e0 * duration - 18.3421e0 * aerobic_te
                + 0.2145e0 * avg_hr_with_zeros + 5.8932e0 * is_trail
            WHEN 'strength' THEN 12.8932e0 + 0.4567e0 * training_load + 0.0008e0 * duration - 12.4532e0 * aerobic_te
                + 8.3421e0 * anaerobic_te
            ELSE 8.2341e0 + 0.8605e0 * training_load + 0.0007e0 * duration - 24.0555e0 * aerobic_te
        END AS score
    FROM training_days
)
SELECT user_id, date, coalesce(category, 'other') AS category, coalesce(is_trail, 0) AS is_trail,
    if(duration <> 0 AND score > 0, round_even(score * 10, 0) / 10, 0) AS tss
FROM calendar
LEFT JOIN scored USING (user_id, date)
