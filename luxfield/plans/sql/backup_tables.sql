SELECT table_name, 'backup_20250410T010000Z' AS snapshot_name, 'copied' AS outcome, row_count
FROM (
    SELECT 'daily_weather' AS table_name, count(*) AS row_count FROM daily_weather
    UNION ALL SELECT 'minute_readings', count(*) FROM minute_readings
    UNION ALL SELECT 'sensors', count(*) FROM sensors
    UNION ALL SELECT 'sensor_sets', count(*) FROM sensor_sets
    UNION ALL SELECT 'raw_messages', count(*) FROM raw_messages
    UNION ALL SELECT 'light_readings', count(*) FROM light_readings
)
