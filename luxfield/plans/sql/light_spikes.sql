SELECT sensor_id, reading_time, light_intensity, previous_value, next_value,
    reading_time = min(reading_time) OVER (PARTITION BY sensor_id, time_bucket(INTERVAL 1 MINUTE, reading_time))
        AS first_of_minute
FROM {{parts/neighbouring_samples}}
QUALIFY light_intensity - greatest(previous_value, next_value) > 10000
    AND previous_time >= reading_time - INTERVAL 60 SECOND AND next_time <= reading_time + INTERVAL 60 SECOND
