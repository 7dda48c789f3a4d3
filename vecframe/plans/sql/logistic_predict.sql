-- Margin with the saved weights and the class from its sign (null at exactly 0).
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
w AS (SELECT list(weight ORDER BY dim) AS w FROM model_weights),
scored AS (SELECT event_id, label, list_sum(list_transform(range(18), lambda j: features[j + 1] * w[j + 1])) AS margin FROM valid, w)
SELECT event_id, label, margin, CASE WHEN margin > 0 THEN 1 WHEN margin < 0 THEN 0 END::INTEGER AS prediction FROM scored
