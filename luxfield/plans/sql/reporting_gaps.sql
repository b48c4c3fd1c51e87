WITH times AS (
    SELECT DISTINCT sensor_id, reading_time FROM light_readings
    WHERE sensor_set_id IS DISTINCT FROM 'test' AND reading_time <= TIMESTAMPTZ '2025-04-10 01:00:00+00'
), steps AS (
    SELECT *, lead(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS next_time FROM times
)
SELECT sensor_id, reading_time AS gap_start, coalesce(next_time, TIMESTAMPTZ '2025-04-10 01:00:00+00') AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, next_time IS NULL AS is_open
FROM steps
WHERE gap_seconds > 900
