WITH peaks AS (
    SELECT sensor_set_id, local_date, zone, max(lux) FILTER (lux > 0) AS peak,
        max(lux) FILTER (lux > 0 AND sensors.sensor_id IS NOT NULL) AS listed_peak
    FROM {{parts/local_docs}} LEFT JOIN sensors USING (sensor_id, sensor_set_id)
    GROUP BY ALL
), radiation AS (
    SELECT sensor_set_id, local_date, max(greatest(direct_radiation, shortwave_radiation)) AS watts
    FROM {{parts/local_weather}} GROUP BY ALL HAVING watts > 0
)
SELECT sensor_set_id, local_date, local_date::TIMESTAMP AT TIME ZONE zone AS day_start,
    (local_date + 1)::TIMESTAMP AT TIME ZONE zone AS day_end,
    range(day_start, day_start + INTERVAL 24 HOUR, INTERVAL 1 HOUR) AS hour_ticks,
    coalesce(peak, 10000) AS colour_max,
    coalesce(ceil(listed_peak / 1000) * 1000, 10000)::BIGINT AS intensity_axis,
    coalesce(ceil(watts / 100) * 100, 1000)::BIGINT AS radiation_axis
FROM peaks LEFT JOIN radiation USING (sensor_set_id, local_date)
