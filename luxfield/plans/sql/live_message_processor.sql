SELECT message_id, try_cast(payload AS JSON) IS NOT NULL AS decoded,
    count(*) FILTER (verdict = 'written') AS written,
    count(*) FILTER (verdict = 'error') AS errors,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (json_exists(element, '$.status')) AS status_readings,
    count(*) FILTER (json_type(element) = 'OBJECT' AND NOT json_exists(element, '$.status')) AS pings
FROM (SELECT DISTINCT * FROM {{parts/decoded_deliveries}}) LEFT JOIN {{parts/checked_elements}} USING (message_id)
GROUP BY ALL
