WITH messages AS (
    SELECT try_cast(payload AS JSON) AS document,
        if(json_type(document) = 'ARRAY', document -> '$[*]', [document]) AS elements,
        len([element FOR element IN elements IF (element ->> '$.sensor_set_id') = 'test']) AS lost
    FROM raw_messages
)
SELECT *, rows_before - rows_removed AS rows_after
FROM (
    SELECT 'raw_messages' AS table_name, count(*) AS rows_before,
        count(*) FILTER (lost > 0 AND lost = len(elements)) AS rows_removed,
        count(*) FILTER (lost > 0 AND lost < len(elements)) AS rows_changed
    FROM messages
    UNION ALL SELECT 'light_readings', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM light_readings
    UNION ALL SELECT 'minute_readings', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM minute_readings
    UNION ALL SELECT 'level_docs', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM level_docs
    UNION ALL SELECT 'live_readings', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM live_readings
    UNION ALL SELECT 'latest_state', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM latest_state
    UNION ALL SELECT 'sensors', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM sensors
    UNION ALL SELECT 'sensor_sets', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM sensor_sets
    UNION ALL SELECT 'weather_responses', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM weather_responses
    UNION ALL SELECT 'daily_weather', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM daily_weather
    UNION ALL SELECT 'hourly_weather', count(*), count(*) FILTER (sensor_set_id = 'test'), 0 FROM hourly_weather
)
