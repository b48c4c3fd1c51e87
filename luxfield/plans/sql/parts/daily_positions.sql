-- Every position of the daily arrays of usable responses, and whether it is good.
SELECT * EXCLUDE (time, sunrise, sunset),
    if(length(time) = 10, try_strptime(time, '%Y-%m-%d')::DATE, NULL) AS weather_date,
    if(length(sunrise) = 16, try_strptime(sunrise, '%Y-%m-%dT%H:%M'), NULL) AT TIME ZONE 'UTC' AS sunrise,
    if(length(sunset) = 16, try_strptime(sunset, '%Y-%m-%dT%H:%M'), NULL) AT TIME ZONE 'UTC' AS sunset,
    weather_date IS NOT NULL AND place < shortest AS is_good
FROM (
    SELECT origin.*, list_min([coalesce(len(series), 0) FOR series IN [
            sunrise, sunset, daylight_duration, sunshine_duration, temperature_2m_max, temperature_2m_min,
            uv_index_max, uv_index_clear_sky_max, rain_sum, showers_sum, precipitation_sum, snowfall_sum,
            precipitation_hours]]) AS shortest,
        unnest(range(len(time))) AS place, unnest(COLUMNS(* EXCLUDE (origin)))
    FROM (
        SELECT struct_pack(response_id, sensor_set_id, fetched_at, timezone, latitude, longitude) AS origin,
            unnest(json_transform(body -> '$.daily', '{
                "time": ["VARCHAR"], "sunrise": ["VARCHAR"], "sunset": ["VARCHAR"],
                "daylight_duration": ["VARCHAR"], "sunshine_duration": ["VARCHAR"],
                "temperature_2m_max": ["VARCHAR"], "temperature_2m_min": ["VARCHAR"], "uv_index_max": ["VARCHAR"],
                "uv_index_clear_sky_max": ["VARCHAR"], "rain_sum": ["VARCHAR"], "showers_sum": ["VARCHAR"],
                "precipitation_sum": ["VARCHAR"], "snowfall_sum": ["VARCHAR"], "precipitation_hours": ["VARCHAR"]}'))
        FROM {{parts/judged_responses}}
        WHERE refusal IS NULL
    )
)
WHERE place IS NOT NULL
