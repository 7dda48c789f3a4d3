-- Rank of each distinct (event_id, value): rows, repeats counted, that sort strictly before it.
WITH kept AS (SELECT event_id, value FROM events WHERE value IS NOT NULL AND NOT isnan(value)),
grouped AS (SELECT event_id, value, count(*) AS w FROM kept GROUP BY event_id, value)
SELECT event_id, value,
       coalesce(sum(w) OVER (ORDER BY value, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS rank
FROM grouped
