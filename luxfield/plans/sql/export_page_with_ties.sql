WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY max_last_updated, sensor_id, observation_minute, sensor_set_id NULLS LAST) <= 500 AS in_plain_page
    FROM {{parts/changed_quarter_hours}}
)
FROM placed WHERE max_last_updated IN (SELECT max_last_updated FROM placed WHERE in_plain_page)
