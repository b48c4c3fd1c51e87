-- Readings with their minute, and whether they lie after their sensor's newest stored minute.
SELECT light_readings.*, time_bucket(INTERVAL 1 MINUTE, reading_time) AS observation_minute,
    reading_time > coalesce(mark, to_timestamp(0)) AS is_new
FROM light_readings LEFT JOIN (
    SELECT sensor_id, max(observation_minute) AS mark FROM minute_readings
    WHERE observation_minute < TIMESTAMPTZ '2025-04-10 01:00:00+00' GROUP BY sensor_id
) USING (sensor_id)
