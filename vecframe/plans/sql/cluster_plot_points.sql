-- As cluster_coordinates, for the first 10,000 output lines by position.
WITH first_lines AS (SELECT * FROM cluster_lines ORDER BY line_id LIMIT 10000),
good AS (
  SELECT line_id,
         TRY_CAST(regexp_extract(line, '^\(([+-]?[0-9]+),\(\[(.*)\],1\)\)$', 1) AS INTEGER) AS cluster,
         list_transform(string_split(regexp_extract(line, '^\(([+-]?[0-9]+),\(\[(.*)\],1\)\)$', 2), ','), lambda x: x::DOUBLE) AS features
  FROM first_lines
  WHERE regexp_full_match(line, '\(([+-]?[0-9]+),\(\[(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)(?:,(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity))*\],1\)\)')
)
SELECT p.coord_id, p.x, p.y, g.cluster FROM plot_coords p JOIN good g ON g.line_id = p.coord_id WHERE g.cluster IS NOT NULL
