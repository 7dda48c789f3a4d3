-- Element-wise sums and counts of valid distinct events per run.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
cells AS (SELECT run_id, generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x FROM valid)
SELECT run_id, dim::INTEGER AS dim, sum(x) AS total, count(*) AS n FROM cells GROUP BY run_id, dim
