-- Every version of every sleep, with its local start and end in whole seconds.
SELECT *,
    CASE
        WHEN timezone_offset = 'Z' THEN INTERVAL 0 MINUTE
        WHEN regexp_full_match(timezone_offset, '[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN try_cast(ltrim(timezone_offset, '+') || ':00' AS INTERVAL)
    END AS shift,
    CASE WHEN regexp_full_match(start_utc, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z')
        THEN try_strptime(start_utc[:19], '%Y-%m-%dT%H:%M:%S')
    END AS started,
    CASE WHEN regexp_full_match(end_utc, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z')
        THEN try_strptime(end_utc[:19], '%Y-%m-%dT%H:%M:%S')
    END AS ended,
    started + shift AS local_start,
    ended + shift AS local_end
FROM sleeps
