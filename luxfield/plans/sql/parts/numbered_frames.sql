-- The frames of listed sets, numbered within their local date.
SELECT sensor_set_id, frame_time, local_date,
    (row_number() OVER (PARTITION BY sensor_set_id, local_date ORDER BY frame_time) - 1)::INT AS frame_index,
    avg(lux) AS mean_level
FROM {{parts/local_docs}}
GROUP BY sensor_set_id, frame_time, local_date
