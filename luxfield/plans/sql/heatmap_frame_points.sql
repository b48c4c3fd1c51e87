SELECT sensor_id, frame_time, sensor_set_id, local_date, frame_index, position_y_ft AS x, position_x_ft AS y,
    lux AS light_level, zone IS NOT NULL AS has_marker
FROM {{parts/numbered_frames}} JOIN sensors USING (sensor_set_id)
LEFT JOIN {{parts/local_docs}} USING (sensor_id, sensor_set_id, frame_time, local_date)
