WITH frames AS (
    SELECT sensor_set_id, frame_time AS point_time, local_date,
        list(sensor_id ORDER BY sensor_id) AS sensor_ids, list(lux ORDER BY sensor_id) AS levels
    FROM {{parts/local_docs}} SEMI JOIN sensors USING (sensor_set_id)
    GROUP BY ALL
), weather AS (
    SELECT *, weather_time AS point_time FROM {{parts/local_weather}} SEMI JOIN frames USING (sensor_set_id, local_date)
), points AS (
    FROM frames
    UNION ALL
    SELECT sensor_set_id, point_time, local_date, [], [] FROM weather ANTI JOIN frames USING (sensor_set_id, point_time)
)
SELECT points.*, direct_radiation, shortwave_radiation
FROM points ASOF LEFT JOIN weather USING (sensor_set_id, local_date, point_time)
