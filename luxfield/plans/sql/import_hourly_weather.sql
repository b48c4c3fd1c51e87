WITH imported AS (
    SELECT weather_time, sensor_set_id,
        coalesce(COLUMNS(* EXCLUDE (
            response_id, sensor_set_id, fetched_at, timezone, latitude, longitude, place, time, weather_time)), 0),
        timezone, latitude, longitude, 'open-meteo' AS data_source, fetched_at AS last_updated
    FROM {{parts/hourly_positions}}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_set_id, weather_time ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
FROM hourly_weather ANTI JOIN imported USING (sensor_set_id, weather_time) UNION ALL FROM imported
