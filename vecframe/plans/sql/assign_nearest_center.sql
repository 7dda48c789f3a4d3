-- Nearest saved center (lowest number on ties) and distance for each valid distinct point.
WITH valid AS (
  SELECT DISTINCT ON (point_id) point_id, features
  FROM points
  WHERE len(features) = 8 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
dists AS (
  SELECT v.point_id, v.features, c.cluster,
         list_sum(list_transform(range(8), lambda j: (v.features[j + 1] - c.center[j + 1]) * (v.features[j + 1] - c.center[j + 1]))) AS sq
  FROM valid v, start_centers c
),
assigned AS (
  SELECT point_id, features, cluster, sqrt(sq) AS distance
  FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster) AS r FROM dists)
  WHERE r = 1
)
SELECT point_id, cluster, distance FROM assigned
