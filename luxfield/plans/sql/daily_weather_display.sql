SELECT sensor_set_id, weather_date,
    coalesce(strftime(COLUMNS('^sun(rise|set)$') AT TIME ZONE zone, '%-I:%M:%S %p') || ' (' || zone || ')', 'N/A')
        AS '\0',
    coalesce(strftime(to_timestamp(floor(COLUMNS('.*_duration'))) AT TIME ZONE 'UTC', '%H:%M:%S'), 'N/A') AS '\0',
    coalesce(round(COLUMNS('temperature.*')::VARCHAR::DECIMAL(30, 12) * 1.8 + 32, 1) || ' °F ('
        || round(COLUMNS('temperature.*')::VARCHAR::DECIMAL(30, 12), 1) || ' °C)', 'N/A') AS '\0',
    coalesce(round(COLUMNS('uv_index.*')::VARCHAR::DECIMAL(30, 12), 1)::VARCHAR, 'N/A') AS '\0',
    coalesce(round(COLUMNS('(rain|showers|precipitation)_sum')::VARCHAR::DECIMAL(30, 12), 1) || ' mm', 'N/A') AS '\0',
    coalesce(round(snowfall_sum::VARCHAR::DECIMAL(30, 12), 1) || ' cm', 'N/A') AS snowfall_sum,
    coalesce(regexp_replace((precipitation_hours + 0)::VARCHAR, '\.0$', ''), 'N/A') AS precipitation_hours,
    coalesce(data_source, 'N/A') AS data_source
FROM daily_weather JOIN {{parts/zones}} USING (sensor_set_id)
