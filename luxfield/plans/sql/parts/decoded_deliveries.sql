-- Deliveries with their decoded text, null if that is not base64 of UTF-8.
SELECT message_id, publish_time,
    if(regexp_full_match(payload_base64, '[A-Za-z0-9+/]*={0,2}'), try(decode(from_base64(payload_base64))), NULL)
        AS payload
FROM topic_messages
