WITH latest_state AS {{stream_latest_readings}}
SELECT sensor_set_id, 'update' AS record_type, published.* EXCLUDE (sensor_set_id)
FROM sensor_sets LEFT JOIN {{latest_readings_export}} AS published USING (sensor_set_id)
UNION ALL BY NAME
SELECT sensor_set_id, 'connected' AS record_type FROM sensor_sets
