WITH steps AS (
    SELECT sensor_id, reading_time,
        reading_time > lag(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) + INTERVAL 900 SECOND
            AS opens
    FROM light_readings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS number FROM steps
)
SELECT sensor_id, min(reading_time) AS session_start, max(reading_time) AS session_end, count(*) AS reading_count
FROM numbered
GROUP BY sensor_id, number
