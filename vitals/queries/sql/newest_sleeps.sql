SELECT * FROM sleep_times
QUALIFY row_number() OVER (PARTITION BY user_id, sleep_id ORDER BY seq DESC) = 1
