WITH named AS (SELECT message_id FROM {{parts/topic_elements}} WHERE (element ->> '$.sensor_id') <> '')
SELECT bool_and(message_id NOT IN (FROM named)) AS is_junk,
    first(message_id ORDER BY publish_time, message_id) AS first_message_id, min(publish_time) AS first_sent,
    max(publish_time) AS last_sent, count(*) - 1 AS retries
FROM (SELECT DISTINCT * FROM {{parts/decoded_deliveries}})
WHERE payload IS NOT NULL
GROUP BY payload
HAVING retries > 0
