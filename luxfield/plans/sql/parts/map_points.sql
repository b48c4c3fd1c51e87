-- The levels that can be drawn, at their map positions.
SELECT sensor_set_id, observation_minute AS frame_time, sensor_id, smoothed_light_intensity AS lux,
    position_y_ft AS x, position_x_ft AS y
FROM level_docs JOIN sensors USING (sensor_id, sensor_set_id)
WHERE lux IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
