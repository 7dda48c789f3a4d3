-- Rank of each valid event's value within its dimension, ties by event id.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
cells AS (SELECT event_id, generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS value FROM valid)
SELECT event_id, dim::INTEGER AS dim, value, row_number() OVER (PARTITION BY dim ORDER BY value, event_id) - 1 AS rank
FROM cells
