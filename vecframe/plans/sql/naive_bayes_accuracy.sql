-- Held-out accuracy of the vote-count classifier on the binned sets.
WITH train AS (SELECT label, bins FROM binned_events WHERE split = 'train'),
test AS (SELECT event_id, label, bins FROM binned_events WHERE split = 'test'),
model AS (
  SELECT label, dim, bin, count(*) AS n
  FROM (SELECT label, generate_subscripts(bins, 1) - 1 AS dim, unnest(bins) AS bin FROM train)
  GROUP BY ALL
),
cells AS (SELECT event_id, generate_subscripts(bins, 1) - 1 AS dim, unnest(bins) AS bin FROM test),
per_class AS (
  SELECT event_id, label, sum(n) AS votes FROM cells JOIN model USING (dim, bin) GROUP BY event_id, label
),
best AS (
  SELECT event_id, label
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY votes DESC, label) AS r FROM per_class)
  WHERE r = 1
),
predicted AS (
  SELECT t.label, coalesce(b.label, (SELECT min(label) FROM train)) AS prediction
  FROM test t LEFT JOIN best b USING (event_id)
)
SELECT count(*) FILTER (WHERE label = prediction) AS correct, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = prediction)) / count(*) END AS accuracy
FROM predicted
