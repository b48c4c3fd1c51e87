-- The rows of both weather tables, each with the start of its period.
SELECT 'daily' AS grain, sensor_set_id, weather_date::TIMESTAMP AT TIME ZONE 'UTC' AS period_start, last_updated
FROM daily_weather
UNION ALL
SELECT 'hourly', sensor_set_id, weather_time, last_updated FROM hourly_weather
