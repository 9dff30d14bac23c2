WITH printed AS (
    SELECT user_id, place, title, if(trend > 0 AND metric <> 'weight', '+', '') AS plus,
        if(
            metric = 'weight',
            (round_even(COLUMNS('^(value|trend)$') * 10, 0)::BIGINT / 10)::VARCHAR,
            round_even(COLUMNS('^(value|trend)$'), 0)::BIGINT::VARCHAR
        )
    FROM period_comparison
    JOIN indicators USING (metric)
)
SELECT user_id,
    string_agg(
        printf(e'%s: %s (%s)\n', title, coalesce(value, 'N/A'), coalesce(plus || trend, 'N/A')), '' ORDER BY place
    ) AS digest
FROM printed
GROUP BY user_id
