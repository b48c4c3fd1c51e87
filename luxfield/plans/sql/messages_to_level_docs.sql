WITH minutes AS (
    FROM {{stream_clean_readings}}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, time_bucket(INTERVAL 1 MINUTE, reading_time)
        ORDER BY reading_time, ingestion_time NULLS LAST, light_intensity, sensor_set_id NULLS LAST) = 1
)
SELECT sensor_id, sensor_set_id, time_bucket(INTERVAL 15 MINUTE, reading_time) AS observation_minute,
    count(*) AS minute_count, round_even(avg(light_intensity), 0)::BIGINT AS smoothed_light_intensity
FROM minutes
GROUP BY ALL
