SELECT sensor_id, r.sensor_set_id, reading_time, light_intensity,
    weather_time, direct_radiation, shortwave_radiation, cloud_cover
FROM light_readings r ASOF LEFT JOIN hourly_weather w
    ON r.sensor_set_id = w.sensor_set_id AND reading_time >= weather_time
