-- Quarter hours over only the minutes written after the export bookmark.
SELECT sensor_id, sensor_set_id, time_bucket(INTERVAL 15 MINUTE, observation_minute) AS observation_minute,
    round_even(avg(smoothed_light_intensity), 0)::BIGINT AS smoothed_light_intensity,
    max(last_updated) AS max_last_updated
FROM minute_readings
WHERE last_updated > TIMESTAMPTZ '2025-04-07 12:00:00+00'
GROUP BY 1, 2, 3
