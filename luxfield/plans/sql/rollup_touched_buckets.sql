SELECT sensor_id, sensor_set_id, time_bucket(INTERVAL 15 MINUTE, observation_minute) AS observation_minute,
    round_even(avg(smoothed_light_intensity), 0)::BIGINT AS smoothed_light_intensity, count(*) AS minute_count,
    count(*) FILTER (last_updated > TIMESTAMPTZ '2025-04-07 12:00:00+00') AS changed_minutes,
    max(last_updated) AS max_last_updated
FROM minute_readings
GROUP BY 1, 2, 3
HAVING changed_minutes > 0
