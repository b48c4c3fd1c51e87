WITH docs AS {{parts/local_docs}}
SELECT sensor_id, local_date, sensor_set_id,
    ((epoch((local_date + 1)::TIMESTAMP AT TIME ZONE zone) - epoch(local_date::TIMESTAMP AT TIME ZONE zone)) / 900)::INT
        AS expected_docs,
    count(lux) AS present_docs, present_docs / expected_docs AS coverage
FROM (SELECT DISTINCT sensor_set_id, local_date, zone FROM docs) JOIN sensors USING (sensor_set_id)
LEFT JOIN docs USING (sensor_id, sensor_set_id, local_date, zone)
GROUP BY sensor_id, local_date, sensor_set_id, zone
