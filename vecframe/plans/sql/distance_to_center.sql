-- Euclidean distance from each valid point to saved center 0.
WITH valid AS (
  SELECT DISTINCT ON (point_id) point_id, features
  FROM points
  WHERE len(features) = 8 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
c AS (SELECT center FROM start_centers WHERE cluster = 0)
SELECT point_id, sqrt(list_sum(list_transform(range(8), lambda j: (features[j + 1] - c.center[j + 1]) * (features[j + 1] - c.center[j + 1])))) AS distance
FROM valid, c
