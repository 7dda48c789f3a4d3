-- Vote-count prediction: most summed train counts of the row's bins, lowest label on ties.
WITH train AS (SELECT label, bins FROM binned_events WHERE split = 'train'),
test AS (SELECT event_id, bins FROM binned_events WHERE split = 'test'),
model AS (
  SELECT label, dim, bin, count(*) AS n
  FROM (SELECT label, generate_subscripts(bins, 1) - 1 AS dim, unnest(bins) AS bin FROM train)
  GROUP BY ALL
),
cells AS (SELECT event_id, generate_subscripts(bins, 1) - 1 AS dim, unnest(bins) AS bin FROM test),
per_class AS (
  SELECT event_id, label, sum(n)::BIGINT AS votes
  FROM cells JOIN model USING (dim, bin)
  GROUP BY event_id, label
),
best AS (
  SELECT event_id, label, votes
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY votes DESC, label) AS r FROM per_class)
  WHERE r = 1
)
SELECT t.event_id,
       coalesce(b.label, (SELECT min(label) FROM train))::INTEGER AS prediction,
       coalesce(b.votes, 0)::BIGINT AS votes
FROM test t LEFT JOIN best b USING (event_id)
