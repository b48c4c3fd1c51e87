WITH polled AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ingestion_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS poll_time,
        last_value(nullif(sensor_set_id, '') IGNORE NULLS) OVER (
            PARTITION BY sensor_id ORDER BY ingestion_time, reading_time) AS member_of
    FROM live_readings
    QUALIFY row_number() OVER (PARTITION BY sensor_id, poll_time ORDER BY ingestion_time DESC, reading_time DESC) = 1
), moves AS (
    SELECT poll_time, member_of, lag(member_of) OVER (PARTITION BY sensor_id ORDER BY poll_time) AS former FROM polled
), events AS (
    SELECT member_of AS sensor_set_id, poll_time, if(member_of = former, 'changed', 'added') AS kind
    FROM moves WHERE member_of IS NOT NULL
    UNION ALL
    SELECT former, poll_time, 'removed' FROM moves WHERE former <> member_of
), updates AS (
    SELECT sensor_set_id, poll_time, count(*) FILTER (kind = 'added') AS added,
        count(*) FILTER (kind = 'removed') AS removed, count(*) FILTER (kind = 'changed') AS changed
    FROM events GROUP BY ALL
)
SELECT *, (sum(added - removed) OVER in_order)::BIGINT AS sensor_count,
    coalesce(date_diff('minute', lag(poll_time) OVER in_order, poll_time) - 1, 0) AS heartbeats
FROM updates
WINDOW in_order AS (PARTITION BY sensor_set_id ORDER BY poll_time)
