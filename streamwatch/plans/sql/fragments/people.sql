-- The non-blank CSV lines with their fields, as text and typed.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM people_csv_lines
    WHERE trim(line_text, ' ') <> ''
),
texts AS (SELECT *, fields[1] AS name, fields[2] AS age_text, fields[3] AS time_text FROM split)
SELECT
    *,
    CASE WHEN regexp_full_match(age_text, '[+-]?\d+') THEN TRY_CAST(age_text AS INTEGER) END AS age,
    {{readable_time}} AS event_time
FROM texts
