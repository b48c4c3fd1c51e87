SELECT sensor_set_id, sensor_id, time_bucket(INTERVAL 1 MINUTE, publish_time) AS minute_start,
    count(DISTINCT message_id) AS ping_count, count(*) AS data_points
FROM {{parts/signals}}
WHERE status_class IS NULL AND sensor_set_id <> 'test'
GROUP BY ALL
