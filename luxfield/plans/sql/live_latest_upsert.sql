WITH ordered AS (FROM {{parts/topic_readings}})
SELECT sensor_id, arg_max(COLUMNS(* EXCLUDE (sensor_id, age)), -age)
FROM (SELECT *, 1 AS age FROM latest_state UNION ALL BY NAME SELECT *, 0 AS age FROM {{parts/last_metrics}})
GROUP BY sensor_id
