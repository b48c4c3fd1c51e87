SELECT message_id, payload, publish_time AS ingestion_time, (publish_time AT TIME ZONE 'UTC')::DATE AS ingestion_date
FROM {{parts/decoded_deliveries}}
WHERE payload IS NOT NULL
