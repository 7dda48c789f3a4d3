-- Valid distinct events divided by their Euclidean length.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
normed AS (SELECT event_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS len FROM valid)
SELECT event_id, CASE WHEN len = 0 THEN NULL ELSE list_transform(features, lambda x: x / len) END AS unit FROM normed
