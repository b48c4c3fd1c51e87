-- The instant that the column time_text gives in ISO 8601; no zone means UTC.
CASE
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(time_text AS TIMESTAMPTZ)
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
        THEN try_cast(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
END
