SELECT grain,
    sensor_set_id || left(strftime(period_start AT TIME ZONE 'UTC', '_%Y-%m-%d_%H'), if(grain = 'daily', 11, 14))
        AS doc_id,
    sensor_set_id, period_start, last_updated, period_start < TIMESTAMPTZ '2025-04-08 00:00:00+00' AS is_correction
FROM {{parts/weather_periods}}
WHERE last_updated > TIMESTAMPTZ '2025-04-08 00:00:00+00' AND sensor_set_id <> ''
QUALIFY period_start = max(period_start) OVER (PARTITION BY grain, doc_id)
