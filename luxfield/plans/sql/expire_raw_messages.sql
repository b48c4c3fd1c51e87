SELECT (arrived AT TIME ZONE 'UTC')::DATE AS ingestion_date,
    count(*) FILTER (arrived < TIMESTAMPTZ '2020-04-11 01:00:00+00') AS expired_rows,
    count(*) FILTER (arrived >= TIMESTAMPTZ '2020-04-11 01:00:00+00') AS kept_rows
FROM (SELECT coalesce(ingestion_time, TIMESTAMPTZ '2025-04-10 01:00:00+00') AS arrived FROM raw_messages)
GROUP BY ALL
