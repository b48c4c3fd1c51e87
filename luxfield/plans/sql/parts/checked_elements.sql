-- Topic elements with their time and whether they are written, skipped or an error.
SELECT *, element ->> '$.sensor_id' AS sensor_id, element ->> '$.timestamp' AS time_text,
    {{parts/iso_time}} AS reading_time,
    CASE
        WHEN coalesce(sensor_id, '') = '' OR coalesce(time_text, '') = '' THEN 'skipped'
        WHEN reading_time IS NOT NULL
            AND list_has_all(['NULL', 'VARCHAR'], json_type(
                element, ['$.sensor_id', '$.sensor_set_id', '$.status', '$.commit_sha', '$.commit_timestamp']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(element, ['$.battery_percent', '$.wifi_dbm']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(
                element, ['$.light_intensity', '$.battery_voltage', '$.chip_temp_c', '$.chip_temp_f']))
            THEN 'written'
        ELSE 'error'
    END AS verdict
FROM {{parts/topic_elements}}
