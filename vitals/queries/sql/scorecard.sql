WITH graded AS (
    SELECT c.*,
        value_colours[1 + len([b FOR b IN value_limits IF b <= value])] AS level_letter,
        trend_colours[1 + len([b FOR b IN trend_limits IF b <= trend])] AS trend_letter,
        MAP {'R': 'red', 'Y': 'yellow', 'G': 'green'} AS colours
    FROM period_comparison c
    JOIN indicators USING (metric)
)
SELECT user_id, block, metric, value, trend, if(value IS NULL, NULL, colours[level_letter]) AS status,
    if(trend IS NULL, NULL, colours[trend_letter]) AS trend_status
FROM graded
