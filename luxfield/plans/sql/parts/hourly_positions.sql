-- The positions of the hourly arrays of usable responses that hold a valid time.
SELECT *, try_strptime(time, '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS weather_time
FROM (
    SELECT origin.*, unnest(range(len(time))) AS place, unnest(COLUMNS(* EXCLUDE (origin)))
    FROM (
        SELECT struct_pack(response_id, sensor_set_id, fetched_at, timezone, latitude, longitude) AS origin,
            unnest(json_transform(body -> '$.hourly', '{
                "time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "precipitation": ["DOUBLE"],
                "relative_humidity_2m": ["DOUBLE"], "cloud_cover": ["DOUBLE"], "visibility": ["DOUBLE"],
                "soil_temperature_0cm": ["DOUBLE"], "soil_moisture_1_to_3cm": ["DOUBLE"], "uv_index": ["DOUBLE"],
                "uv_index_clear_sky": ["DOUBLE"], "shortwave_radiation": ["DOUBLE"],
                "direct_radiation": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"]}'))
        FROM {{parts/judged_responses}}
        WHERE refusal IS NULL
    )
)
WHERE length(time) = 16 AND weather_time IS NOT NULL
