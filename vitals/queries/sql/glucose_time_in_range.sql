WITH newest AS (
    SELECT * FROM glucose_readings QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY seq DESC) = 1
), lasting AS (
    SELECT *, least(date_diff('minute', ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts)), 15) AS lasts FROM newest
)
SELECT user_id, date, sum(lasts)::BIGINT AS covered_minutes,
    100 * sum(if(glucose < 70, lasts, 0)) / covered_minutes AS time_below_range,
    100 * sum(if(glucose BETWEEN 70 AND 140, lasts, 0)) / covered_minutes AS time_in_range,
    100 * sum(if(glucose > 140, lasts, 0)) / covered_minutes AS time_above_range
FROM lasting
GROUP BY user_id, date
