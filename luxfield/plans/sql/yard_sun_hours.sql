WITH points AS {{parts/map_points}},
days AS (
    SELECT sensor_set_id, count(DISTINCT frame_time) AS day_count
    FROM points WHERE lux >= 100 GROUP BY sensor_set_id, (frame_time AT TIME ZONE 'UTC')::TIME
    QUALIFY row_number() OVER (PARTITION BY sensor_set_id ORDER BY day_count DESC) = 1
)
SELECT sensor_set_id, cell_x, cell_y, day_count, count(*) FILTER (intensity >= 31999.5) / 4 / day_count AS sun_hours,
    ['shade', 'part shade', 'part sun', 'full sun'][least(floor(sun_hours / 2), 3)::INT + 1] AS sun_class
FROM {{parts/cell_fields}} JOIN days USING (sensor_set_id)
GROUP BY sensor_set_id, cell_x, cell_y, day_count
