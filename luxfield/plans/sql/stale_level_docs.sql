WITH expected AS (
    SELECT sensor_id, sensor_set_id, time_bucket(INTERVAL 15 MINUTE, observation_minute) AS bucket,
        round_even(avg(smoothed_light_intensity), 0)::BIGINT AS expected_level
    FROM minute_readings
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, bucket ORDER BY max(last_updated) DESC NULLS LAST, sensor_set_id DESC NULLS LAST) = 1
)
SELECT expected.sensor_id, bucket AS observation_minute, expected.sensor_set_id, expected_level,
    smoothed_light_intensity AS stored_level,
    CASE
        WHEN docs.sensor_id IS NULL THEN 'missing'
        WHEN docs.sensor_set_id IS DISTINCT FROM expected.sensor_set_id THEN 'other_set'
        WHEN stored_level IS DISTINCT FROM expected_level THEN 'other_level'
    END AS problem
FROM expected
LEFT JOIN level_docs docs ON docs.sensor_id = expected.sensor_id AND docs.observation_minute = bucket
WHERE problem IS NOT NULL
