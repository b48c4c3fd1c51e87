WITH pings AS (
    SELECT DISTINCT sensor_set_id, sensor_id, publish_time AS last_ping
    FROM {{parts/signals}}
    WHERE status_class IS NULL AND sensor_set_id <> 'test' AND publish_time <= TIMESTAMPTZ '2025-04-10 01:00:00+00'
)
SELECT *, last_ping + INTERVAL 900 SECOND AS fired_at,
    lead(last_ping) OVER (PARTITION BY sensor_set_id, sensor_id ORDER BY last_ping) AS resolved_at
FROM pings
QUALIFY coalesce(resolved_at, TIMESTAMPTZ '2025-04-10 01:00:00+00') > fired_at
