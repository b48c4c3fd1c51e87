-- Known levels with the weather of their hour, where the sun is up.
SELECT sensor_id, d.sensor_set_id, observation_minute, smoothed_light_intensity AS lux, shortwave_radiation, cloud_cover
FROM level_docs d JOIN hourly_weather w
    ON d.sensor_set_id = w.sensor_set_id AND weather_time = time_bucket(INTERVAL 1 HOUR, observation_minute)
WHERE lux IS NOT NULL AND shortwave_radiation > 0
