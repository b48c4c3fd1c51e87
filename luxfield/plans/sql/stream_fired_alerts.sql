SELECT * EXCLUDE (resolved_at) FROM {{ping_absence_alerts}}
