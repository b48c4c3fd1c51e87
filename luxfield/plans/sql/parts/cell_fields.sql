-- The field at every cell of every frame of the enclosing query's table "points".
SELECT sensor_set_id, frame_time, point_count, (cell // 33)::INT AS cell_x, (cell % 33)::INT AS cell_y,
    [1 / greatest((p.x - cell // 33 - 0.5) ** 2 + (p.y - cell % 33 - 0.5) ** 2, 0.25) FOR p IN spots] AS weights,
    list_dot_product(weights, levels) / list_sum(weights) AS intensity
FROM (
    SELECT sensor_set_id, frame_time, count(*) AS point_count, list(struct_pack(x, y) ORDER BY sensor_id) AS spots,
        list(lux::DOUBLE ORDER BY sensor_id) AS levels, unnest(range(133 * 33)) AS cell
    FROM points GROUP BY sensor_set_id, frame_time
)
