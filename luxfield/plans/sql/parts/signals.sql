-- Objects among the topic's elements, with their sender; pings have no class.
SELECT *,
    if(json_type(element, '$.sensor_id') = 'VARCHAR', element ->> '$.sensor_id', 'Unknown Sensor') AS sensor_id,
    if(json_type(element, '$.sensor_set_id') = 'VARCHAR', element ->> '$.sensor_set_id', 'Unknown Sensor Set')
        AS sensor_set_id,
    if(json_type(element, '$.status') = 'VARCHAR', element ->> '$.status', NULL) AS status,
    CASE
        WHEN regexp_matches(status, '^(battery$|\[(boot|wake)\] battery)') THEN 'battery'
        WHEN starts_with(status, '[boot]') THEN 'boot'
        WHEN json_exists(element, '$.status') THEN 'skipped'
    END AS status_class
FROM {{parts/topic_elements}}
WHERE json_type(element) = 'OBJECT'
