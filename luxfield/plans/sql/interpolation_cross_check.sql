WITH points AS {{parts/map_points}},
estimates AS (
    SELECT own.sensor_id, sensor_set_id, frame_time, own.lux,
        weighted_avg(other.lux, 1 / greatest((own.x - other.x) ** 2 + (own.y - other.y) ** 2, 0.25)) AS estimate
    FROM points own JOIN points other USING (sensor_set_id, frame_time)
    WHERE own.sensor_id <> other.sensor_id
    GROUP BY own.sensor_id, sensor_set_id, frame_time, own.lux
)
SELECT sensor_id, sensor_set_id, count(*) AS frame_count, avg(lux) AS mean_level, avg(estimate) AS mean_estimate,
    round(avg(abs(estimate - lux)), 6) AS mean_abs_error
FROM estimates
GROUP BY ALL
