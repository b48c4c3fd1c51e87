WITH grouped AS (
    SELECT sensor_set_id, (ingestion_time AT TIME ZONE 'UTC')::DATE AS ingestion_date, count(*) AS reading_count,
        list_sort(list((epoch_us(ingestion_time) - epoch_us(reading_time)) / 1e6)) AS lags
    FROM light_readings WHERE ingestion_time IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[ceil(reading_count / 2)::BIGINT] AS median_lag,
    lags[ceil(95 * reading_count / 100)::BIGINT] AS p95_lag, lags[-1] AS max_lag,
    len([x FOR x IN lags IF x > 900]) AS late_rows, len([x FOR x IN lags IF x < 0]) AS future_rows
FROM grouped
