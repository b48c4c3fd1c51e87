WITH brightest AS (
    SELECT sensor_set_id, frame_time, min(lux) AS lowest, max(lux) AS highest
    FROM {{parts/map_points}} GROUP BY sensor_set_id, frame_time
    QUALIFY row_number() OVER (PARTITION BY sensor_set_id ORDER BY sum(lux) DESC, frame_time) = 1
), scales AS (
    SELECT DISTINCT sensor_set_id, frame_time, max(lux) OVER (PARTITION BY sensor_set_id, local_date) AS peak
    FROM {{parts/local_docs}}
), points AS (
    FROM {{parts/map_points}} SEMI JOIN brightest USING (sensor_set_id, frame_time)
), cells AS (
    SELECT *, least(least(greatest(intensity, lowest), highest) / if(peak > 0, peak, 10000), 1) AS share
    FROM {{parts/cell_fields}} JOIN scales USING (sensor_set_id, frame_time)
    JOIN brightest USING (sensor_set_id, frame_time)
)
SELECT sensor_set_id, cell_x, cell_y, frame_time, intensity, floor(31 + 223 * share + 0.5)::INT AS red,
    floor(41 + 199 * share + 0.5)::INT AS green, floor(55 + 83 * share + 0.5)::INT AS blue
FROM cells
