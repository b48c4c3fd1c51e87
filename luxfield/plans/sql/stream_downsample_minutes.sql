SELECT sensor_id, time_bucket(INTERVAL 1 MINUTE, reading_time) AS observation_minute,
    light_intensity AS smoothed_light_intensity, sensor_set_id, reading_time AS sample_time
FROM light_readings
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, observation_minute
    ORDER BY reading_time, ingestion_time NULLS LAST, light_intensity, sensor_set_id NULLS LAST) = 1
