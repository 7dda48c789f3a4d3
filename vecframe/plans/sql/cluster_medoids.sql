-- Member nearest each cluster mean (distance rounded to 9 decimals, lowest id on ties).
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
),
cells AS (SELECT cluster, generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x FROM assigned),
means AS (SELECT cluster, list(m ORDER BY dim) AS mean FROM (SELECT cluster, dim, avg(x) AS m FROM cells GROUP BY cluster, dim) GROUP BY cluster),
scored AS (
  SELECT a.cluster, a.point_id, a.features,
         round(sqrt(list_sum(list_transform(range(8), lambda j: (a.features[j + 1] - m.mean[j + 1]) * (a.features[j + 1] - m.mean[j + 1])))), 9) AS d
  FROM assigned a JOIN means m USING (cluster)
)
SELECT cluster, point_id AS medoid_id, features AS center
FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY d, point_id) AS r FROM scored)
WHERE r = 1
