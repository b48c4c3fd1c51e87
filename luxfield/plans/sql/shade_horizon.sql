WITH sunlit AS (
    SELECT *, max(smoothed_light_intensity) OVER (PARTITION BY sensor_set_id, observation_minute) AS yard_level,
        (epoch(observation_minute) + 450) / 86400 - 10957.5 AS days
    FROM level_docs JOIN sensor_sets USING (sensor_set_id)
    WHERE smoothed_light_intensity IS NOT NULL
    QUALIFY yard_level >= 10000
), sky AS (
    SELECT *, radians(357.528 + 0.9856003 * days) AS anomaly, radians(23.439 - 0.0000004 * days) AS tilt,
        radians(280.460 + 0.9856474 * days + 1.915 * sin(anomaly) + 0.020 * sin(2 * anomaly)) AS ecliptic,
        asin(sin(tilt) * sin(ecliptic)) AS declination,
        radians(280.46061837 + 360.98564736629 * days + longitude)
            - atan2(cos(tilt) * sin(ecliptic), cos(ecliptic)) AS hour_angle,
        radians(latitude) AS site,
        degrees(asin(sin(site) * sin(declination) + cos(site) * cos(declination) * cos(hour_angle))) AS elevation,
        180 + degrees(atan2(sin(hour_angle), cos(hour_angle) * sin(site) - tan(declination) * cos(site))) AS azimuth
    FROM sunlit
)
SELECT sensor_set_id, sensor_id, 15 * floor(azimuth / 15)::INT AS azimuth_from,
    15 * floor(elevation / 15)::INT AS elevation_from, count(*) AS doc_count,
    avg(smoothed_light_intensity / yard_level) AS light_share,
    avg((2 * smoothed_light_intensity < yard_level)::INT) AS shaded_share
FROM sky
WHERE elevation > 0
GROUP BY ALL
