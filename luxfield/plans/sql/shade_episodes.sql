WITH shaded AS (
    SELECT *, max(smoothed_light_intensity) OVER (PARTITION BY sensor_set_id, observation_minute) AS yard_level
    FROM level_docs WHERE sensor_set_id IS NOT NULL
    QUALIFY yard_level >= 10000 AND 2 * smoothed_light_intensity < yard_level
), runs AS (
    SELECT *, epoch(observation_minute)
        - 900 * row_number() OVER (PARTITION BY sensor_id, sensor_set_id ORDER BY observation_minute) AS run
    FROM shaded
)
SELECT sensor_id, min(observation_minute) AS started_at, sensor_set_id,
    max(observation_minute) + INTERVAL 15 MINUTE AS ended_at, count(*) AS doc_count,
    sum(yard_level - smoothed_light_intensity) / 4 AS lost_lux_hours
FROM runs
GROUP BY sensor_id, sensor_set_id, run
