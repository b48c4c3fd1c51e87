SELECT f.*
FROM {{parts/numbered_frames}} f JOIN {{sunrise_sunset_frames}} USING (sensor_set_id, local_date)
WHERE frame_time BETWEEN sunrise_frame AND sunset_frame
