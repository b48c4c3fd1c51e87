-- Listed sets with the zone of their local time.
SELECT sensor_set_id, if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, 'UTC') AS zone
FROM sensor_sets
