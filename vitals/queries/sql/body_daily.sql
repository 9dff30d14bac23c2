SELECT * EXCLUDE (seq)
FROM body_pulls
WHERE seq IN (SELECT max(seq) FROM body_series WHERE len(body_weight) > 0 GROUP BY user_id)
