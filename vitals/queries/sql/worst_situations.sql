WITH situations AS (
    SELECT user_id, date + 1 AS date, factor, level
    FROM integrated_daily UNPIVOT (
        level FOR factor
        IN (avoid_processed_foods, bed_full, sick_or_ill, injury, alcohol, read_bed, stretch, screen_bed)
    )
    UNION ALL SELECT user_id, date, metric, colour FROM trend_series WHERE metric = 'recovery_score'
), situated AS (
    SELECT s.user_id, factor, level, rise
    FROM meal_rises m
    JOIN situations s ON s.user_id = m.user_id AND s.date = m.ts::DATE
), compared AS (
    SELECT user_id, factor, own.level, count(*) FILTER (m.level = own.level) AS meals,
        avg(rise) FILTER (m.level = own.level) AS mean_rise,
        mean_rise - avg(rise) FILTER (m.level <> own.level) AS excess_rise
    FROM (SELECT DISTINCT user_id, factor, level FROM situated) own
    JOIN situated m USING (user_id, factor)
    GROUP BY user_id, factor, own.level
    HAVING meals >= 3 AND count(*) - meals >= 3
)
SELECT *,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(excess_rise, 6) DESC, factor, level))::INT AS situation_rank
FROM compared
