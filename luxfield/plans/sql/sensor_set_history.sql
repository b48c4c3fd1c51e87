WITH named AS (
    SELECT *, sensor_set_id IS DISTINCT FROM lag(sensor_set_id) OVER in_order AS moved
    FROM level_docs
    WHERE sensor_set_id <> ''
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY observation_minute)
), stays AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY sensor_id ORDER BY observation_minute) AS stay FROM named
)
SELECT sensor_id, sensor_set_id, min(observation_minute) AS valid_from,
    lead(min(observation_minute)) OVER (PARTITION BY sensor_id ORDER BY stay) AS valid_to, count(*) AS doc_count
FROM stays
GROUP BY sensor_id, sensor_set_id, stay
