WITH stored AS (
    SELECT sensor_id,
        max(observation_minute) FILTER (observation_minute < TIMESTAMPTZ '2025-04-10 01:00:00+00') AS mark,
        count(*) FILTER (observation_minute >= TIMESTAMPTZ '2025-04-10 01:00:00+00') AS future
    FROM minute_readings GROUP BY sensor_id
), sampled AS (
    SELECT sensor_id, count(*) FILTER (is_new) AS fresh, count(*) FILTER (NOT is_new) AS late,
        count(DISTINCT observation_minute) FILTER (NOT is_new AND m.sensor_id IS NULL) AS lost
    FROM {{parts/marked_readings}} LEFT JOIN minute_readings m USING (sensor_id, observation_minute)
    GROUP BY sensor_id
)
SELECT sensor_id, mark, coalesce(future, 0) AS future_minutes, coalesce(fresh, 0) AS new_rows,
    coalesce(late, 0) AS late_rows, coalesce(lost, 0) AS lost_minutes
FROM stored FULL JOIN sampled USING (sensor_id)
