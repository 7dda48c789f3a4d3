-- 64-bin cuts per dimension from the seeded 10% sample of valid distinct events.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
sample AS (SELECT * FROM valid WHERE ('0x' || substr(md5('42:' || event_id::VARCHAR), 1, 8))::UBIGINT < 0.1 * 4294967296),
cells AS (SELECT generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS value FROM sample),
ranked AS (
  SELECT dim, value, row_number() OVER (PARTITION BY dim ORDER BY value) - 1 AS r, count(*) OVER (PARTITION BY dim) // 64 AS step
  FROM cells
)
SELECT dim::INTEGER AS dim, (r // step - 1)::INTEGER AS cut_index, value AS cut
FROM ranked WHERE r > 0 AND r % step = 0 AND r // step <= 63
