-- Bins of every valid event from cuts fitted on all valid events (cuts strictly below).
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
cells AS (SELECT event_id, generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS value FROM valid),
ranked AS (
  SELECT dim, value, row_number() OVER (PARTITION BY dim ORDER BY value) - 1 AS r, count(*) OVER (PARTITION BY dim) // 64 AS step
  FROM cells
),
cuts AS (SELECT dim, value AS cut FROM ranked WHERE r > 0 AND r % step = 0 AND r // step <= 63),
binned AS (
  SELECT c.event_id, c.dim, count(k.cut) AS bin
  FROM cells c LEFT JOIN cuts k ON k.dim = c.dim AND k.cut < c.value
  GROUP BY c.event_id, c.dim
)
SELECT v.event_id, v.label, list(b.bin::INTEGER ORDER BY b.dim) AS bins
FROM binned b JOIN valid v USING (event_id)
GROUP BY v.event_id, v.label
