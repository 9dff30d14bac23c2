-- Watch days beside their workout totals, before VO2max is carried forward and nulls are filled.
WITH fetched AS (
    SELECT user_id, calendar_date AS date, stats.*,
        predictions[1].time_5k AS predicted_5k, predictions[1].time_10k AS predicted_10k,
        predictions[1].time_half_marathon AS predicted_half, predictions[1].time_marathon AS predicted_marathon,
        nullif(max_metrics[1].generic.vo2_max_value, 0) AS vo2max
    FROM watch_days
    WHERE stats IS NOT NULL AND calendar_date BETWEEN (SELECT first_day FROM period) AND (SELECT today FROM period)
    QUALIFY row_number() OVER (PARTITION BY user_id, calendar_date ORDER BY seq DESC) = 1
), totals AS (
    SELECT user_id, date, sum(COLUMNS('^(training_load|device_tss)$')),
        sum(COLUMNS('^(duration|distance|elevation_gain)$')),
        sum(duration) FILTER (type = 'strength_training') / 60 AS strength_minutes
    FROM activities
    GROUP BY user_id, date
)
SELECT * FROM fetched LEFT JOIN totals USING (user_id, date)
