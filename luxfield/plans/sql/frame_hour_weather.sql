SELECT f.sensor_set_id, frame_time,
    CASE WHEN weather_time = frame_time THEN 'exact' WHEN weather_time < frame_time THEN 'previous' ELSE 'none' END
        AS match_kind,
    weather_time, temperature_2m, cloud_cover, uv_index, precipitation
FROM {{parts/numbered_frames}} f ASOF LEFT JOIN {{parts/local_weather}} w
    ON f.sensor_set_id = w.sensor_set_id AND f.local_date = w.local_date AND frame_time >= weather_time
