SELECT sensor_set_id || strftime(weather_time AT TIME ZONE 'UTC', '_%Y-%m-%d_%H') AS doc_id, sensor_set_id,
    * EXCLUDE (sensor_set_id)
FROM hourly_weather
WHERE weather_time > TIMESTAMPTZ '2025-04-01 00:00:00+00' AND sensor_set_id <> ''
QUALIFY weather_time = max(weather_time) OVER (PARTITION BY doc_id)
