WITH written AS (
    SELECT sensor_id, observation_minute, smoothed_light_intensity, sensor_set_id, true AS exported
    FROM {{parts/changed_quarter_hours}}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, observation_minute ORDER BY max_last_updated DESC, sensor_set_id DESC NULLS LAST) = 1
)
SELECT sensor_id || strftime(observation_minute AT TIME ZONE 'UTC', '_%Y-%m-%dT%H:%M:%S+00:00') AS doc_id, *
FROM (FROM written UNION ALL SELECT *, false FROM level_docs ANTI JOIN written USING (sensor_id, observation_minute))
