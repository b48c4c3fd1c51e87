WITH hours AS (
    SELECT sensor_set_id, time_bucket(INTERVAL 1 HOUR, reading_time) AS hour_start, count(*) AS reading_count,
        avg(light_intensity) AS mean_intensity, max(light_intensity) AS max_intensity
    FROM light_readings WHERE sensor_set_id IS NOT NULL GROUP BY ALL
)
SELECT hours.*, shortwave_radiation, cloud_cover
FROM hours LEFT JOIN hourly_weather w ON hours.sensor_set_id = w.sensor_set_id AND hour_start = weather_time
