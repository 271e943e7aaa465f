-- The text in time_text as a time, if it is an ISO date and time.
CASE WHEN regexp_full_match(
    time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
) THEN TRY_CAST(time_text AS TIMESTAMPTZ) END
