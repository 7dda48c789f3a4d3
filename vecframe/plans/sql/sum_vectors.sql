-- Element-wise sums over valid distinct events.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
cells AS (SELECT generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x FROM valid),
dims AS (SELECT range AS dim FROM range(18))
SELECT d.dim::INTEGER AS dim, coalesce(sum(c.x), 0.0) AS total, (SELECT count(*) FROM valid) AS n
FROM dims d LEFT JOIN cells c ON c.dim = d.dim
GROUP BY d.dim
