-- The topic's storable readings, numbered in order of arrival.
SELECT sensor_id, reading_time, element ->> '$.sensor_set_id' AS sensor_set_id, publish_time AS ingestion_time,
    unnest(json_transform(element, '{
        "light_intensity": "DOUBLE", "status": "VARCHAR", "battery_voltage": "DOUBLE", "battery_percent": "INTEGER",
        "wifi_dbm": "INTEGER", "chip_temp_c": "DOUBLE", "chip_temp_f": "DOUBLE", "commit_sha": "VARCHAR",
        "commit_timestamp": "VARCHAR"}')),
    row_number() OVER (ORDER BY publish_time, message_id, element_index) AS place
FROM {{parts/checked_elements}}
WHERE verdict = 'written'
