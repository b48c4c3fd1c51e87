WITH points AS {{parts/map_points}}
SELECT sensor_set_id, cell_x, cell_y, count(*) AS frame_count, sum(intensity) / 4 AS lux_hours
FROM {{parts/cell_fields}}
GROUP BY ALL
