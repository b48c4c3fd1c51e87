SELECT r.sensor_id, r.sensor_set_id, d.sensor_id IS NULL AS unknown_sensor, s.sensor_set_id IS NULL AS unknown_set,
    coalesce(d.sensor_set_id <> r.sensor_set_id, false) AS set_mismatch,
    count(*) AS reading_count, min(reading_time) AS first_reading, max(reading_time) AS last_reading
FROM light_readings r LEFT JOIN sensors d ON r.sensor_id = d.sensor_id
LEFT JOIN sensor_sets s ON r.sensor_set_id = s.sensor_set_id
WHERE unknown_sensor OR unknown_set OR set_mismatch
GROUP BY ALL
