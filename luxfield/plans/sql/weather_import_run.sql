WITH days AS (
    SELECT response_id, count(*) FILTER (is_good) AS good, count(*) FILTER (NOT is_good) AS bad
    FROM {{parts/daily_positions}} GROUP BY response_id
), hours AS (
    SELECT response_id, count(*) AS good FROM {{parts/hourly_positions}} GROUP BY response_id
)
SELECT response_id, sensor_set_id,
    coalesce(refusal, CASE WHEN days.bad > 0 THEN 'daily_error' WHEN hours.good IS NULL THEN 'no_hourly_rows' END, 'ok')
        AS outcome,
    coalesce(days.good, 0) AS daily_rows, coalesce(hours.good, 0) AS hourly_rows
FROM {{parts/judged_responses}} LEFT JOIN days USING (response_id) LEFT JOIN hours USING (response_id)
