WITH parsed AS (
    SELECT ingestion_time, try_cast(payload AS JSON) AS document FROM raw_messages
), elements AS (
    SELECT ingestion_time, unnest(if(json_type(document) = 'ARRAY', document -> '$[*]', [document])) AS element
    FROM parsed
), members AS (
    SELECT ingestion_time, json_keys(element) AS names, unnest(json_keys(element)) AS field_name,
        unnest(json_type(element, '$.*')) AS kind, unnest(range(len(json_keys(element)))) AS place
    FROM elements WHERE json_type(element) = 'OBJECT'
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS occurrences, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM members
WHERE NOT list_contains(names[place + 2:], field_name)
GROUP BY ALL
