-- Every line of the glucose export with its time and value, null where they cannot be read.
SELECT *,
    CASE WHEN regexp_full_match(device_time, '(\d\d-\d\d-|\d\d/\d\d/)\d{4} \d\d:\d\d')
        THEN try_strptime(replace(device_time, '/', '-'), '%d-%m-%Y %H:%M')
    END AS ts,
    CASE WHEN isfinite(historic_glucose) THEN historic_glucose WHEN isfinite(scan_glucose) THEN scan_glucose END
        AS glucose
FROM glucose_export
