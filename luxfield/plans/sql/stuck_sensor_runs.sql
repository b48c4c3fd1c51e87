WITH numbered AS (
    SELECT *, count(*) FILTER (light_intensity <> previous_value OR reading_time > previous_time + INTERVAL 900 SECOND)
        OVER (PARTITION BY sensor_id ORDER BY reading_time) AS run
    FROM {{parts/neighbouring_samples}}
)
SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, light_intensity,
    count(*) AS sample_count
FROM numbered
WHERE light_intensity > 0
GROUP BY sensor_id, run, light_intensity
HAVING ended_at >= started_at + INTERVAL 900 SECOND
