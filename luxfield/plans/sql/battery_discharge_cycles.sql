WITH steps AS (
    SELECT sensor_id, reading_time, battery_percent,
        battery_percent - lag(battery_percent) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS rise
    FROM live_readings WHERE battery_percent IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (rise >= 10) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS number FROM steps
), cycles AS (
    SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS ended_at,
        arg_min(battery_percent, reading_time) AS start_percent, arg_max(battery_percent, reading_time) AS end_percent,
        count(*) AS report_count,
        (start_percent - end_percent) / nullif((epoch_us(ended_at) - epoch_us(started_at)) / 864e8, 0) AS drain_per_day
    FROM numbered GROUP BY sensor_id, number
)
SELECT *,
    if(started_at = max(started_at) OVER (PARTITION BY sensor_id) AND drain_per_day > 0,
        end_percent / drain_per_day, NULL) AS days_left
FROM cycles
