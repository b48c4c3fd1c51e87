WITH known AS (
    SELECT sensor_id, observation_minute AS known_at, smoothed_light_intensity AS lux,
        lead(smoothed_light_intensity) OVER in_order AS next_lux,
        date_diff('minute', observation_minute, lead(observation_minute) OVER in_order) AS apart
    FROM minute_readings WHERE smoothed_light_intensity IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY observation_minute)
)
SELECT sensor_id, known_at AS observation_minute, lux AS light_intensity, false AS is_filled FROM known
UNION ALL
SELECT sensor_id, known_at + to_minutes(step), lux + (next_lux - lux) * step / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM known WHERE apart <= 15)
