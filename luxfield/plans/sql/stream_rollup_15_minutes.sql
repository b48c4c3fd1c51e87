SELECT sensor_id, sensor_set_id, time_bucket(INTERVAL 15 MINUTE, sample_time) AS observation_minute,
    count(*) AS minute_count, round_even(avg(smoothed_light_intensity), 0)::BIGINT AS smoothed_light_intensity
FROM {{stream_downsample_minutes}}
GROUP BY 1, 2, 3
