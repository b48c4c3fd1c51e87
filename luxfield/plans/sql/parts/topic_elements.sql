-- The elements of each message that is JSON; a non-array is one element.
SELECT message_id, publish_time, unnest(elements) AS element, unnest(range(len(elements)))::INT AS element_index
FROM (
    SELECT *, try_cast(payload AS JSON) AS document,
        if(json_type(document) = 'ARRAY', document -> '$[*]', [document]) AS elements
    FROM (SELECT DISTINCT * FROM {{parts/decoded_deliveries}})
)
WHERE document IS NOT NULL
