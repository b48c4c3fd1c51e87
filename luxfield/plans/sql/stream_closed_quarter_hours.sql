-- All rows come in one batch, so none is late and the watermark ends an hour behind the newest of them.
WITH credible AS (
    FROM light_readings WHERE reading_time <= TIMESTAMPTZ '2025-04-10 01:01:00+00' AND epoch(reading_time) >= 0
), firsts AS (
    FROM credible
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, time_bucket(INTERVAL 1 MINUTE, reading_time)
        ORDER BY reading_time, ingestion_time, light_intensity, sensor_set_id NULLS LAST) = 1
)
SELECT sensor_id, sensor_set_id, time_bucket(INTERVAL 15 MINUTE, reading_time) AS observation_minute,
    count(*) AS minute_count, round_even(avg(light_intensity), 0)::BIGINT AS smoothed_light_intensity
FROM firsts
WHERE observation_minute + INTERVAL 75 MINUTE <= (SELECT max(reading_time) FROM credible)
GROUP BY 1, 2, 3
