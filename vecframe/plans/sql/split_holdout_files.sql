-- Every raw labeled line with test for each fifth position by line id, train otherwise.
SELECT line_id, CASE WHEN (row_number() OVER (ORDER BY line_id) - 1) % 5 = 0 THEN 'test' ELSE 'train' END AS split, line
FROM collision_lines
