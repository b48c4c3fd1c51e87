WITH distances AS (
    SELECT f.*, abs(epoch_us(frame_time) - epoch_us(coalesce(sunrise, min(frame_time) OVER same_day))) AS to_sunrise,
        abs(epoch_us(frame_time) - epoch_us(coalesce(sunset, max(frame_time) OVER same_day))) AS to_sunset,
        frame_time = max(frame_time) OVER same_day AS is_last
    FROM {{parts/numbered_frames}} f
    LEFT JOIN daily_weather w ON f.sensor_set_id = w.sensor_set_id AND local_date = weather_date
    WINDOW same_day AS (PARTITION BY f.sensor_set_id, local_date)
)
SELECT sensor_set_id, local_date, count(*) AS frame_count,
    first(frame_index ORDER BY to_sunrise, frame_time) AS sunrise_index,
    first(frame_time ORDER BY to_sunrise, frame_time) AS sunrise_frame,
    first(frame_index ORDER BY to_sunset, is_last DESC, frame_time) AS sunset_index,
    first(frame_time ORDER BY to_sunset, is_last DESC, frame_time) AS sunset_frame
FROM distances
GROUP BY ALL
