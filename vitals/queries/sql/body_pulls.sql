-- The days of every pull of the scale, in kilograms.
WITH entries AS (
    SELECT seq, user_id, 'weight' AS series, unnest(body_weight) AS entry, generate_subscripts(body_weight, 1) AS place
    FROM body_series
    UNION ALL
    SELECT seq, user_id, 'fat', unnest(body_fat), generate_subscripts(body_fat, 1) FROM body_series
), valid AS (
    SELECT seq, user_id, series, try_cast(entry.date_time AS DATE) AS date, try_cast(entry.value AS DOUBLE) AS amount
    FROM entries
    WHERE regexp_full_match(entry.date_time, '\d{4}-\d\d-\d\d')
        AND regexp_full_match(entry.value, '-?\d+(\.\d+)?')
        AND date BETWEEN (SELECT first_day FROM period) AND (SELECT today FROM period)
    QUALIFY row_number() OVER (PARTITION BY seq, series, date ORDER BY place DESC) = 1
)
SELECT w.user_id, w.date, if(p.weight_unit = 'lb', w.amount * 0.45359237e0, w.amount) AS weight,
    f.amount AS body_fat, w.seq
FROM valid w
LEFT JOIN valid f ON f.series = 'fat' AND f.seq = w.seq AND f.date = w.date
LEFT JOIN profiles p ON p.user_id = w.user_id
WHERE w.series = 'weight'
