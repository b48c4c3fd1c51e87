SELECT sensor_set_id, least(greatest(floor(cloud_cover / 25), 0), 3)::INT AS cloud_band, count(*) AS doc_count,
    avg(lux) AS mean_level, avg(shortwave_radiation) AS mean_radiation, mean_level / mean_radiation AS lux_per_watt
FROM {{parts/daytime_pairs}}
WHERE cloud_cover IS NOT NULL
GROUP BY 1, 2
