SELECT seq, user_id, device_serial, record_type, ts, glucose
FROM glucose_lines
SEMI JOIN glucose_readings USING (seq)
QUALIFY row_number() OVER (PARTITION BY user_id, device_serial, record_type, ts ORDER BY seq DESC) = 1
