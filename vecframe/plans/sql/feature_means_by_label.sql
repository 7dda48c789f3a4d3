-- Mean vector and count of valid distinct events per class.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
cells AS (SELECT label, generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x FROM valid),
means AS (SELECT label, dim, avg(x) AS m, count(*) AS n FROM cells GROUP BY label, dim)
SELECT label, max(n) AS n, list(m ORDER BY dim) AS mean FROM means GROUP BY label
