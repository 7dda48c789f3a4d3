-- Accuracy of the saved weights on the held-out valid events (every fifth distinct id).
WITH valid AS (
  SELECT DISTINCT ON (event_id) event_id, run_id, label, features, recorded_at
  FROM collisions
  WHERE label IN (0, 1) AND len(features) = 18
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
pos AS (SELECT event_id, row_number() OVER (ORDER BY event_id) - 1 AS p FROM (SELECT DISTINCT event_id FROM collisions)),
w AS (SELECT list(weight ORDER BY dim) AS w FROM model_weights),
scored AS (
  SELECT label, list_sum(list_transform(range(18), lambda j: features[j + 1] * w[j + 1])) AS margin
  FROM valid JOIN pos USING (event_id), w WHERE p % 5 = 0
),
predicted AS (SELECT label, CASE WHEN margin > 0 THEN 1 WHEN margin < 0 THEN 0 END AS prediction FROM scored)
SELECT count(*) FILTER (WHERE label = prediction) AS correct, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = prediction)) / count(*) END AS accuracy
FROM predicted
