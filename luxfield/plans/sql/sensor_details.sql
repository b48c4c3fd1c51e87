SELECT sensor_id, sensor_set_id, position_x_ft, position_y_ft, board, light_sensor_model,
    light_intensity, battery_percent, wifi_dbm, chip_temp_f, last_seen,
    coalesce(strftime(last_seen AT TIME ZONE zone, '%Y-%m-%d %H:%M'), 'N/A') AS last_seen_local
FROM sensors JOIN {{parts/zones}} USING (sensor_set_id) LEFT JOIN latest_state USING (sensor_id, sensor_set_id)
