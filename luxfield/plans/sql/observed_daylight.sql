WITH seen AS (
    SELECT sensor_set_id, local_date, min(frame_time) AS first_light,
        max(frame_time) + INTERVAL 15 MINUTE AS last_light,
        count(DISTINCT frame_time) FILTER (lux >= 10000) / 4 AS bright_hours
    FROM {{parts/local_docs}} WHERE lux >= 100 GROUP BY ALL
)
SELECT seen.*, (epoch_us(first_light) - epoch_us(sunrise)) / 6e7 AS minutes_after_sunrise,
    (epoch_us(sunset) - epoch_us(last_light)) / 6e7 AS minutes_before_sunset,
    sunshine_duration / 3600 AS reported_sunshine_hours
FROM seen LEFT JOIN daily_weather w ON seen.sensor_set_id = w.sensor_set_id AND local_date = weather_date
