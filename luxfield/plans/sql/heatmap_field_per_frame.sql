WITH points AS {{parts/map_points}}
SELECT sensor_set_id, frame_time, point_count, min(intensity) AS min_intensity, avg(intensity) AS mean_intensity,
    max(intensity) AS max_intensity, count(*) FILTER (intensity >= 9999.5) AS bright_cells
FROM {{parts/cell_fields}}
GROUP BY ALL
