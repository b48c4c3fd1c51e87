WITH fetched AS (
    SELECT * EXCLUDE (response_id, timezone, latitude, longitude, place, time)
    FROM {{parts/hourly_positions}}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_set_id, weather_time ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
), new_values AS (
    FROM fetched UNPIVOT (new_value FOR metric IN (COLUMNS(* EXCLUDE (sensor_set_id, weather_time, fetched_at))))
), old_values AS (
    FROM (SELECT * EXCLUDE (timezone, latitude, longitude, data_source, last_updated) FROM hourly_weather)
    UNPIVOT (old_value FOR metric IN (COLUMNS(* EXCLUDE (sensor_set_id, weather_time))))
)
SELECT metric, (fetched_at::DATE - weather_time::DATE)::INT AS age_days, count(*) AS compared,
    count(*) FILTER (new_value <> old_value) AS revised, avg(abs(new_value - old_value)) AS mean_change,
    max(abs(new_value - old_value)) AS max_change
FROM new_values JOIN old_values USING (sensor_set_id, weather_time, metric)
GROUP BY ALL
