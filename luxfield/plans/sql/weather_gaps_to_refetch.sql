WITH hours AS (
    SELECT sensor_set_id, (weather_time AT TIME ZONE 'UTC')::DATE AS weather_date,
        count(DISTINCT hour(weather_time AT TIME ZONE 'UTC')) AS present
    FROM hourly_weather GROUP BY ALL
), calendar AS (
    SELECT sensor_set_id,
        unnest((SELECT generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY) FROM hours))::DATE
            AS weather_date
    FROM sensor_sets
), incomplete AS (
    SELECT sensor_set_id, weather_date, (daily_weather.weather_date IS NULL)::INT AS no_day,
        24 - coalesce(present, 0) AS no_hours,
        weather_date - row_number() OVER (PARTITION BY sensor_set_id ORDER BY weather_date)::INT AS run
    FROM calendar LEFT JOIN hours USING (sensor_set_id, weather_date)
    LEFT JOIN daily_weather USING (sensor_set_id, weather_date)
    WHERE no_day + no_hours > 0
)
SELECT sensor_set_id, min(weather_date) AS start_date, max(weather_date) AS end_date,
    sum(no_day)::BIGINT AS missing_days, sum(no_hours)::BIGINT AS missing_hours
FROM incomplete
GROUP BY sensor_set_id, run
