SELECT DISTINCT message_id, publish_time, payload_base64 FROM topic_messages
