WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY grain ORDER BY period_start, sensor_set_id NULLS FIRST) AS place,
        row_number() OVER (PARTITION BY grain, period_start ORDER BY sensor_set_id DESC NULLS LAST) - 1 AS ties_after
    FROM {{parts/weather_periods}}
)
SELECT grain, (place - 1) // if(grain = 'daily', 500, 200) + 1 AS page_number, count(*) AS row_count,
    min(period_start) AS first_time, max(period_start) AS last_time,
    arg_max_null(sensor_set_id, place) AS last_set_id, arg_max(ties_after, place) AS ties_left_behind
FROM placed
GROUP BY ALL
