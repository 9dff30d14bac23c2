WITH newest_recoveries AS (
    SELECT * FROM recoveries QUALIFY row_number() OVER (PARTITION BY user_id, sleep_id ORDER BY seq DESC) = 1
), nights AS (
    SELECT user_id, local_start::DATE + (local_start::TIME > TIME '20:00:00')::INT AS date,
        strftime(local_start, '%H:%M:%S') AS sleep_time, sleep_id,
        s.score.sleep_performance_percentage AS sleep_score_performance,
        s.score.sleep_consistency_percentage AS sleep_score_consistency,
        s.score.sleep_efficiency_percentage AS sleep_score_efficiency,
        s.score.stage_summary.total_in_bed_time_milli / 1000 / 60 / 60 AS sleep_duration,
        s.score.stage_summary.total_rem_sleep_time_milli / 1000 / 60 / 60 AS sleep_rem,
        s.score.stage_summary.total_slow_wave_sleep_time_milli / 1000 / 60 / 60 AS sleep_deep,
        s.score.stage_summary.total_light_sleep_time_milli / 1000 / 60 / 60 AS sleep_light,
        s.score.stage_summary.total_awake_time_milli / 1000 / 60 / 60 AS sleep_awake,
        r.score.recovery_score AS recovery_score, r.score.resting_heart_rate AS resting_hr,
        r.score.hrv_rmssd_milli AS hrv, r.score.spo2_percentage AS spo2, r.score.skin_temp_celsius AS skin_temp
    FROM newest_sleeps s
    LEFT JOIN newest_recoveries r USING (user_id, sleep_id)
    WHERE s.score_state = 'SCORED' AND NOT nap AND date >= (SELECT first_day FROM period)
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY s.seq DESC) = 1
)
SELECT user_id, date, sleep_time, sleep_id,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (user_id, date, sleep_time, sleep_id)))
        THEN COLUMNS(* EXCLUDE (user_id, date, sleep_time, sleep_id))
    END
FROM nights
