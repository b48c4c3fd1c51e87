-- Responses with their site, their parsed body and the reason to refuse them, if any.
SELECT weather_responses.*, timezone, latitude, longitude, try_cast(response_json AS JSON) AS body,
    CASE
        WHEN sensor_sets.sensor_set_id IS NULL THEN 'unknown_set'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], list_concat(
            json_type(json_merge_patch(body -> '$.daily', '{"time": null, "sunrise": null, "sunset": null}'), '$.*[*]'),
            json_type(json_merge_patch(body -> '$.hourly', '{"time": null}'), '$.*[*]'))) THEN 'bad_json'
    END AS refusal
FROM weather_responses LEFT JOIN sensor_sets USING (sensor_set_id)
