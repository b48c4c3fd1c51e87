WITH starts AS (
    SELECT sensor_id, reading_time AS valid_from, commit_sha FROM live_readings WHERE commit_sha <> ''
    QUALIFY commit_sha IS DISTINCT FROM lag(commit_sha) OVER (PARTITION BY sensor_id ORDER BY reading_time)
), periods AS (
    SELECT sensor_id, valid_from, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from) AS valid_to,
        commit_sha
    FROM starts
)
SELECT *, (
    SELECT count(*) FROM live_readings r
    WHERE r.sensor_id = periods.sensor_id AND reading_time >= valid_from AND coalesce(reading_time < valid_to, true)
        AND starts_with(status, '[boot]') AND NOT starts_with(status, '[boot] battery')
) AS boot_count
FROM periods
