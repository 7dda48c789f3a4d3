-- w . x with the saved weights for each valid distinct event.
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
w AS (SELECT list(weight ORDER BY dim) AS w FROM model_weights)
SELECT event_id, list_sum(list_transform(range(18), lambda j: features[j + 1] * w[j + 1])) AS margin
FROM valid, w
