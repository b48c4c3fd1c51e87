SELECT *, TIMESTAMPTZ '2025-04-10 01:00:00+00' AS last_updated
FROM {{stream_clean_readings}}
WHERE ingestion_time > (SELECT coalesce(max(ingestion_time), to_timestamp(0)) FROM light_readings)
