WITH sheets AS (
    SELECT * FROM journal_forms WHERE len(grid) >= 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
), responses AS (
    SELECT user_id, grid[1] AS names, unnest(grid) AS cells, generate_subscripts(grid, 1) AS place FROM sheets
), timed AS (
    SELECT *,
        cells[list_position(names, 'Timestamp')] AS sent_text,
        cells[list_position(names, 'Day logging (if empty, yesterday)')] AS stated_text,
        try_strptime(sent_text, '%m/%d/%Y %H:%M:%S') AS sent,
        CASE WHEN regexp_full_match(stated_text, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
            THEN try_strptime(stated_text, ['%m/%d/%Y', '%Y-%m-%d'])::DATE
        END AS stated
    FROM responses
    WHERE place > 1 AND regexp_full_match(sent_text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d')
)
SELECT user_id, coalesce(stated, sent::DATE - 1) AS date,
    nullif(cells[list_position(names, 'Avoid processed foods?')], '') AS avoid_processed_foods,
    nullif(cells[list_position(names, 'Eat close to bedtime?')], '') AS bed_full,
    nullif(cells[list_position(names, 'Feeling sick or ill?')], '') AS sick_or_ill,
    nullif(cells[list_position(names, 'Consume alcohol?')], '') AS alcohol,
    nullif(cells[list_position(names, 'Read non-screen in bed?')], '') AS read_bed,
    nullif(cells[list_position(names, 'Stretch?')], '') AS stretch,
    nullif(cells[list_position(names, 'Screen in bed?')], '') AS screen_bed
FROM timed
WHERE sent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY sent DESC, place DESC) = 1
