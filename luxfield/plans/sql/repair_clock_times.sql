WITH broken AS (
    SELECT * RENAME (reading_time AS device_time),
        min(ingestion_time) OVER (PARTITION BY sensor_id, sensor_set_id, reading_time, light_intensity) AS arrival
    FROM light_readings
    WHERE reading_time NOT BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-11 01:00:00+00'
)
SELECT sensor_id, sensor_set_id, device_time,
    arrival - to_microseconds(epoch_us(max(device_time) OVER upload) - epoch_us(device_time)) AS reading_time,
    light_intensity, ingestion_time
FROM broken
WINDOW upload AS (PARTITION BY sensor_id, arrival, year(device_time) > 2000)
