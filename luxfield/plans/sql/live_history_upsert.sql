SELECT * EXCLUDE (place)
FROM (SELECT *, 0 AS place FROM live_readings UNION ALL BY NAME FROM {{parts/topic_readings}})
QUALIFY place = max(place) OVER (PARTITION BY sensor_id, reading_time)
