WITH reports AS (
    SELECT *, status_class = 'boot' AS by_email, coalesce(element ->> '$.battery_percent', 'N/A') AS charge,
        coalesce(element ->> '$.battery_voltage', 'N/A') AS volts, coalesce(element ->> '$.wifi_dbm', 'N/A') AS wifi
    FROM {{parts/signals}}
    WHERE status_class IN ('battery', 'boot')
)
SELECT message_id, element_index, status_class, sensor_id, sensor_set_id,
    if(by_email, 'Sensor ' || sensor_id, format('Battery {}: {}% ({}V)', sensor_id, charge, volts)) AS title,
    if(by_email, status || E'\n', format(E'Sensor: {}\nBattery: {}V ({}%)\nWiFi: {}dBm', sensor_id, volts, charge, wifi))
        || E'\nSensor Set: ' || sensor_set_id AS body,
    by_email
FROM reports
