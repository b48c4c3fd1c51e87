SELECT sensor_set_id, sensor_id,
    CASE WHEN kept.sensor_id IS NULL THEN 'added' WHEN rebuilt.sensor_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    kept.last_seen AS old_last_seen, rebuilt.last_seen AS new_last_seen
FROM latest_state kept FULL JOIN {{stream_latest_readings}} rebuilt USING (sensor_set_id, sensor_id)
WHERE sensor_set_id <> '' AND (change <> 'changed' OR kept.last_seen IS DISTINCT FROM rebuilt.last_seen)
