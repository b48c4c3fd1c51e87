WITH times AS (
    SELECT sensor_id,
        replace(strftime(COLUMNS('(intensity|percent|dbm|_f)_timestamp|last_seen') AT TIME ZONE 'UTC',
            '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    FROM latest_state
)
SELECT sensor_id, sensor_set_id, light_intensity, times.light_intensity_timestamp, battery_voltage,
    battery_percent, times.battery_percent_timestamp, wifi_dbm, times.wifi_dbm_timestamp,
    chip_temp_f, times.chip_temp_f_timestamp, times.last_seen
FROM latest_state JOIN times USING (sensor_id)
