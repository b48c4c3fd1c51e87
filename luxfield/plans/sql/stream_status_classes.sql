SELECT message_id, element_index, publish_time, sensor_id, sensor_set_id, status, status_class
FROM {{parts/signals}}
WHERE status_class IS NOT NULL
