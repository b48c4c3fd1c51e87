-- One sample per sensor and instant, with the time and value of the samples before and after it.
SELECT *, lag(reading_time) OVER in_order AS previous_time, lag(light_intensity) OVER in_order AS previous_value,
    lead(reading_time) OVER in_order AS next_time, lead(light_intensity) OVER in_order AS next_value
FROM (SELECT sensor_id, reading_time, min(light_intensity) AS light_intensity FROM light_readings GROUP BY ALL)
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY reading_time)
