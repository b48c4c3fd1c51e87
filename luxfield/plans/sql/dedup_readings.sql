SELECT *, count(*) OVER copies AS copies, count(DISTINCT light_intensity) OVER copies > 1 AS conflicting
FROM light_readings
WINDOW copies AS (PARTITION BY sensor_id, reading_time)
QUALIFY row_number() OVER (
    copies ORDER BY ingestion_time NULLS LAST, light_intensity, sensor_set_id NULLS LAST, last_updated NULLS LAST) = 1
