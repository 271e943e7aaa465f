SELECT
    file_id, line_no, name, age, event_time,
    CASE
        WHEN len(fields) <> 3 THEN 'field_count'
        WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_time'
        WHEN age_text IS NOT NULL AND age IS NULL THEN 'bad_age'
    END AS problem
FROM {{people}}
