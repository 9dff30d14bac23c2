SELECT user_id, count(*) AS rows_before, count(*) FILTER (date < DATE '2024-06-10') AS rows_after,
    max(ts) FILTER (date < DATE '2024-06-10') AS last_ts, sum(glucose) FILTER (date < DATE '2024-06-10') AS glucose_sum
FROM glucose_readings
GROUP BY user_id
