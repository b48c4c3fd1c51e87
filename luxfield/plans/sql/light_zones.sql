WITH RECURSIVE lit AS (
    FROM level_docs WHERE sensor_set_id IS NOT NULL AND smoothed_light_intensity >= 100
), links AS (
    SELECT sensor_set_id, a.sensor_id AS reached, b.sensor_id AS onward
    FROM lit a JOIN lit b USING (sensor_set_id, observation_minute)
    GROUP BY ALL
    HAVING count(*) >= 20 AND corr(a.smoothed_light_intensity, b.smoothed_light_intensity) BETWEEN 0.9 AND 2
), paths AS (
    SELECT sensor_set_id, sensor_id, sensor_id AS reached FROM lit
    UNION
    SELECT sensor_set_id, sensor_id, onward FROM paths JOIN links USING (sensor_set_id, reached)
)
SELECT sensor_set_id, sensor_id, min(reached) AS zone_id,
    count(*) OVER (PARTITION BY sensor_set_id, min(reached)) AS zone_size
FROM paths
GROUP BY sensor_set_id, sensor_id
