WITH parsed AS (SELECT *, try_cast(payload AS JSON) AS document FROM raw_messages)
SELECT ingestion_time, strlen(payload) AS payload_bytes,
    CASE
        WHEN document IS NULL OR json_type(document) = 'NULL' THEN 'invalid_json'
        WHEN json_type(document) = 'OBJECT' THEN 'wrapped'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_list_or_object'
        WHEN json_array_length(document) = 0 THEN 'empty_array'
        ELSE 'accepted'
    END AS verdict,
    CASE verdict WHEN 'wrapped' THEN 1 WHEN 'accepted' THEN json_array_length(document) ELSE 0 END::BIGINT
        AS reading_count
FROM parsed
