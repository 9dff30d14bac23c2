SELECT * FROM body_pulls QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY seq DESC) = 1
