SELECT user_id, date, sleep_score_performance, sleep_duration, sleep_score_efficiency, body_battery_highest_value,
    bed_full, read_bed, sleep_time AS sleep_start_time, recovery_score, resting_hr, hrv, tsb, alcohol, stretch,
    round_even(average_stress_level, 0) AS average_stress_level,
    wake_up_glucose, mean_glucose, max_glucose, std_glucose, sugar, carbs, calories_consumed_snacks AS snacks,
    NULL::DOUBLE AS muscle_mass, NULL::DOUBLE AS bench_1rm, NULL::DOUBLE AS pullups_num, NULL::DOUBLE AS squat_1rm,
    NULL::DOUBLE AS jefit_entries, strength_minutes, protein, body_fat, weight,
    round_even(weight * (body_fat / 100) * 10, 0) / 10 AS fat_weight,
    if(isfinite(height_m) AND height_m > 0, round_even(weight / (height_m * height_m) * 10, 0) / 10, NULL) AS bmi,
    calories_net, avoid_processed_foods, fat,
    round_even(predicted_marathon, 0) AS predicted_marathon,
    round_even(vo2max * 10, 0) / 10 AS vo2max,
    round_even(COLUMNS('^(predicted_(5k|10k|half)|distance|elevation_gain)$'), 0),
    ctl
FROM integrated_daily
LEFT JOIN profiles USING (user_id)
