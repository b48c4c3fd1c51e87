WITH arrived AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ingestion_time) AS run,
        time_bucket(INTERVAL 1 MINUTE, reading_time) AS observation_minute
    FROM light_readings WHERE ingestion_time IS NOT NULL
), marks AS (
    SELECT runs.sensor_id, runs.run, max(earlier.observation_minute) AS mark
    FROM (SELECT DISTINCT sensor_id, run FROM arrived) runs
    JOIN (SELECT DISTINCT sensor_id, run, observation_minute FROM arrived) earlier
        ON earlier.sensor_id = runs.sensor_id AND earlier.run < runs.run
        AND earlier.observation_minute < runs.run + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT sensor_id, observation_minute, light_intensity AS smoothed_light_intensity, sensor_set_id,
    count(*) OVER same_minute AS accepted_rows
FROM arrived LEFT JOIN marks USING (sensor_id, run)
WHERE mark IS NULL OR observation_minute >= mark
WINDOW same_minute AS (PARTITION BY sensor_id, observation_minute)
QUALIFY row_number() OVER (
    same_minute ORDER BY reading_time, ingestion_time, light_intensity, sensor_set_id NULLS LAST) = 1
