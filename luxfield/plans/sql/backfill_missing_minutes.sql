SELECT * EXCLUDE (sample_time), TIMESTAMPTZ '2025-04-10 01:00:00+00' AS last_updated
FROM {{stream_downsample_minutes}} ANTI JOIN minute_readings USING (sensor_id, observation_minute)
