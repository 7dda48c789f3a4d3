-- Errors by kind and ranking quality of the saved weights on the held-out valid events.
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
sides AS (SELECT margin, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM scored GROUP BY margin),
below AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM sides),
auc AS (SELECT sum(p * (b + n / 2)) / nullif(sum(p)::DOUBLE * sum(n), 0) AS auc FROM below),
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND margin > 0) AS tp, count(*) FILTER (WHERE label = 1 AND margin < 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND margin > 0) AS fp, count(*) FILTER (WHERE label = 0 AND margin < 0) AS tn,
         count(*) FILTER (WHERE margin = 0) AS undecided, count(*) FILTER (WHERE label = 1) AS positives
  FROM scored
)
SELECT tp, fn, fp, tn, undecided, tp / nullif(tp + fp, 0) AS precision, tp / nullif(positives, 0) AS recall, auc FROM c, auc
