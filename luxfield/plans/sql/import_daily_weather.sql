WITH imported AS (
    SELECT weather_date, sensor_set_id, sunrise, sunset,
        coalesce(COLUMNS('.*_(duration|max|min|sum|hours)$')::DOUBLE, 0) AS '\0',
        timezone, latitude, longitude, 'open-meteo' AS data_source, fetched_at AS last_updated
    FROM {{parts/daily_positions}}
    WHERE is_good
    QUALIFY row_number() OVER (
        PARTITION BY sensor_set_id, weather_date ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
FROM daily_weather ANTI JOIN imported USING (sensor_set_id, weather_date) UNION ALL BY NAME FROM imported
