SELECT sensor_set_id, sensor_id, local_date, count(*) AS doc_count, sum(lux) / 4 AS lux_hours,
    count(*) FILTER (lux >= 10000) / 4 AS bright_hours, max(lux) AS peak_level,
    first(frame_time ORDER BY lux DESC, frame_time) AS peak_time,
    (rank() OVER (PARTITION BY sensor_set_id, local_date ORDER BY sum(lux) DESC))::INT AS exposure_rank
FROM {{parts/local_docs}}
WHERE lux IS NOT NULL
GROUP BY sensor_set_id, sensor_id, local_date
