SELECT sensor_id, frame_time AS observation_minute, sensor_set_id, lux AS smoothed_light_intensity,
    strftime(frame_time AT TIME ZONE zone, '%H:%M') AS local_clock,
    ((epoch_us(frame_time) - epoch_us(local_date::TIMESTAMP AT TIME ZONE zone)) // 60000000)::INT AS elapsed_minutes
FROM {{parts/local_docs}}
WHERE local_date = DATE '2025-03-30'
