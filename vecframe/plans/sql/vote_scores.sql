-- Summed train counts of every class for every binned test row.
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
)
SELECT t.event_id, c.label AS class, coalesce(p.votes, 0)::BIGINT AS votes
FROM test t CROSS JOIN (SELECT DISTINCT label FROM train) c LEFT JOIN per_class p ON p.event_id = t.event_id AND p.label = c.label
