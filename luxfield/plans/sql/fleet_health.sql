SELECT ['antenna', 'board', NULL, 'fleet'][grouping(board, wifi_antenna) + 1] AS grain, board, wifi_antenna,
    count(*) AS sensor_count, count(*) FILTER (last_seen IS NULL) AS never_seen,
    count(*) FILTER (last_seen < (SELECT max(last_seen) FROM latest_state) - INTERVAL 900 SECOND) AS offline,
    avg(battery_percent) AS mean_battery_percent, avg(wifi_dbm) AS mean_wifi_dbm, max(chip_temp_f) AS max_chip_temp_f
FROM sensors LEFT JOIN latest_state USING (sensor_id)
WHERE sensors.sensor_set_id IS DISTINCT FROM 'test'
GROUP BY ROLLUP (board, wifi_antenna)
