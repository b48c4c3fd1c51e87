-- The hourly weather of listed sets, with its local date.
SELECT hourly_weather.*, (weather_time AT TIME ZONE zone)::DATE AS local_date
FROM hourly_weather JOIN {{parts/zones}} USING (sensor_set_id)
