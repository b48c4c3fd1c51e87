SELECT sensor_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM light_readings
GROUP BY sensor_id
QUALIFY estimated_rows * 100 > total_rows
