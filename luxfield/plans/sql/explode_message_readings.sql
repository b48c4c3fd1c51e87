WITH arrays AS (
    SELECT ingestion_time, try_cast(payload AS JSON) AS document FROM raw_messages
), elements AS (
    SELECT ingestion_time, unnest(document -> '$[*]') AS element,
        unnest(range(json_array_length(document)::BIGINT))::INT AS element_index
    FROM arrays WHERE json_type(document) = 'ARRAY'
), typed AS (
    SELECT *,
        if(json_type(element, '$.sensor_id') NOT IN ('OBJECT', 'ARRAY'), element ->> '$.sensor_id', NULL) AS sensor_id,
        if(json_type(element, '$.sensor_set_id') NOT IN ('OBJECT', 'ARRAY'), element ->> '$.sensor_set_id', NULL)
            AS sensor_set_id,
        element ->> '$.timestamp' AS time_text,
        {{parts/iso_time}} AS reading_time,
        try_cast(element ->> '$.light_intensity' AS DOUBLE) AS number
    FROM elements
)
SELECT ingestion_time, element_index, sensor_id, sensor_set_id, reading_time,
    if(isfinite(number), number, NULL) AS light_intensity,
    CASE
        WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN sensor_id IS NULL THEN 'no_sensor'
        WHEN reading_time IS NULL THEN 'no_time'
        WHEN light_intensity IS NULL THEN 'no_intensity'
    END AS reject_reason
FROM typed
