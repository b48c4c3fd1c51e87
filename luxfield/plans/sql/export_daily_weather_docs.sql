SELECT sensor_set_id || '_' || weather_date AS doc_id, sensor_set_id,
    weather_date::TIMESTAMP AT TIME ZONE 'UTC' AS day_start, * EXCLUDE (weather_date, sensor_set_id)
FROM daily_weather
WHERE weather_date > DATE '2025-03-15' AND sensor_set_id <> ''
