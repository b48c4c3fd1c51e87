SELECT sensor_set_id, frame_time, local_date,
    (row_number() OVER (PARTITION BY sensor_set_id, local_date ORDER BY frame_time) - 1)::INT AS frame_index,
    count(*) AS sensor_count,
    '{' || string_agg(to_json(sensor_id) || ':' || coalesce(lux::VARCHAR, 'null'), ',' ORDER BY sensor_id) || '}'
        AS levels_json
FROM {{parts/local_docs}}
WHERE sensor_set_id IN (SELECT sensor_set_id FROM sensors)
GROUP BY sensor_set_id, frame_time, local_date
