-- Summed log-likelihood gradient at the saved weights over valid distinct events.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
w AS (SELECT list(weight ORDER BY dim) AS w FROM model_weights),
resid AS (
  SELECT features, label - 1 / (1 + exp(-list_sum(list_transform(range(18), lambda j: features[j + 1] * w[j + 1])))) AS r
  FROM valid, w
),
cells AS (SELECT generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x, r FROM resid)
SELECT dim::INTEGER AS dim, sum(x * r) AS gradient FROM cells GROUP BY dim
