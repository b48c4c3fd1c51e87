WITH plain AS (
    SELECT sensor_set_id, weather_time, data_source,
        COLUMNS('^(temperature_2m|precipitation|uv_index)$')::VARCHAR::DECIMAL(30, 12) AS '\0',
        regexp_replace((COLUMNS('^(relative.*|cloud.*|visibility|soil.*|.*radiation|wind.*)$') + 0)::VARCHAR, '\.0$', '')
            AS '\0'
    FROM hourly_weather
)
SELECT sensor_set_id, weather_time, (weather_time AT TIME ZONE zone)::DATE AS local_date,
    strftime(weather_time AT TIME ZONE zone, '%H:%M') AS local_clock,
    coalesce(round(temperature_2m * 1.8 + 32, 1) || ' °F (' || round(temperature_2m, 1) || ' °C)', 'N/A')
        AS temperature_2m,
    coalesce(round(precipitation, 1) || ' mm', 'N/A') AS precipitation,
    coalesce(relative_humidity_2m || '%', 'N/A') AS relative_humidity_2m,
    coalesce(cloud_cover || '%', 'N/A') AS cloud_cover,
    coalesce(visibility || ' m', 'N/A') AS visibility,
    coalesce(soil_temperature_0cm || ' °C', 'N/A') AS soil_temperature_0cm,
    coalesce(soil_moisture_1_to_3cm, 'N/A') AS soil_moisture_1_to_3cm,
    coalesce(round(uv_index, 1)::VARCHAR, 'N/A') AS uv_index,
    coalesce(shortwave_radiation || ' W/m²', 'N/A') AS shortwave_radiation,
    coalesce(direct_radiation || ' W/m²', 'N/A') AS direct_radiation,
    coalesce(wind_speed_10m || ' km/h', 'N/A') AS wind_speed_10m,
    coalesce(data_source, 'N/A') AS data_source
FROM plain JOIN {{parts/zones}} USING (sensor_set_id)
