WITH centred AS (
    SELECT user_id, nutrient, grams, max_glucose_2h AS peak,
        grams - avg(grams) OVER person AS extra_grams, peak - avg(peak) OVER person AS extra_peak
    FROM meal_response UNPIVOT (grams FOR nutrient IN (sugar, fiber, fat, protein, starch))
    WINDOW person AS (PARTITION BY user_id, nutrient)
)
SELECT nutrient, count(*) AS meals, count(DISTINCT user_id) AS users,
    nullif(corr(grams, peak), 'NaN') AS overall_r, nullif(corr(extra_grams, extra_peak), 'NaN') AS within_r
FROM centred
GROUP BY nutrient
