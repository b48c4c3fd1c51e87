-- The level documents of listed sets, with their local date.
SELECT sensor_id, sensor_set_id, observation_minute AS frame_time, smoothed_light_intensity AS lux, zone,
    (observation_minute AT TIME ZONE zone)::DATE AS local_date
FROM level_docs JOIN {{parts/zones}} USING (sensor_set_id)
