WITH chosen AS (
    SELECT sensor_id, observation_minute, light_intensity AS smoothed_light_intensity, sensor_set_id,
        TIMESTAMPTZ '2025-04-10 01:00:00+00' AS last_updated
    FROM {{parts/marked_readings}}
    WHERE is_new
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, observation_minute
        ORDER BY reading_time, ingestion_time NULLS LAST, light_intensity, sensor_set_id NULLS LAST) = 1
)
FROM chosen
UNION ALL
FROM minute_readings ANTI JOIN chosen USING (sensor_id, observation_minute)
