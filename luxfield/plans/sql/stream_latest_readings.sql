WITH ordered AS (SELECT *, row_number() OVER (ORDER BY ingestion_time, reading_time) AS place FROM live_readings)
FROM latest_state WHERE false UNION ALL BY NAME FROM {{parts/last_metrics}}
