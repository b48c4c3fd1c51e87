-- Per sensor, the last values in the enclosing query's table "ordered", by its column "place".
SELECT sensor_id, arg_max(nullif(sensor_set_id, ''), place) AS sensor_set_id,
    arg_max(reading_time, place) AS reading_time, max(ingestion_time) AS last_seen,
    arg_max(COLUMNS('^(light_intensity|status|battery_.*|wifi_dbm|chip_.*|commit_.*)$'), place) AS '\1',
    arg_max(if(COLUMNS('^(light_intensity|status|battery_.*|wifi_dbm|chip_.*|commit_.*)$') IS NULL,
        NULL, reading_time), place) AS '\1_timestamp'
FROM ordered
GROUP BY sensor_id
