WITH times AS (
    SELECT sensor_set_id, reading_time AS sampled FROM light_readings
    UNION ALL BY NAME SELECT sensor_set_id, observation_minute AS downsampled FROM minute_readings
    UNION ALL BY NAME SELECT sensor_set_id, observation_minute AS exported FROM level_docs
)
SELECT sensor_set_id, max(sampled) AS newest_reading, max(downsampled) AS newest_minute, max(exported) AS newest_level,
    (epoch_us(TIMESTAMPTZ '2025-04-10 01:00:00+00') - epoch_us(newest_reading)) / 6e7 AS upload_lag_minutes,
    (epoch_us(newest_reading) - epoch_us(newest_minute)) / 6e7 AS downsample_lag_minutes,
    (epoch_us(newest_minute) - epoch_us(newest_level)) / 6e7 AS export_lag_minutes
FROM times
WHERE coalesce(sampled, downsampled, exported) <= TIMESTAMPTZ '2025-04-10 01:00:00+00'
GROUP BY sensor_set_id
