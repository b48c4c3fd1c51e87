WITH signals AS {{parts/signals}}
SELECT message_id, element_index,
    if(status_class = 'skipped', 'sensor_status_message_skipped',
        'sensor_status_' || status_class || '_notification_sent') AS log_name,
    sensor_id, sensor_set_id, status, NULL::BIGINT AS data_point_count
FROM signals WHERE status_class IS NOT NULL
UNION ALL
SELECT message_id, min(element_index), unnest(['sensor_status_ping', 'sensor_data_point_metric']),
    sensor_id, sensor_set_id, NULL, count(*)
FROM signals WHERE status_class IS NULL
GROUP BY message_id, sensor_id, sensor_set_id
