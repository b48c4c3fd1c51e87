SELECT sensor_id, reading_time, light_intensity, sensor_set_id, ingestion_time
FROM {{explode_message_readings}}
WHERE reject_reason IS NULL
