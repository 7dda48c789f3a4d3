-- Every fifth distinct event id by ascending position is held out for test.
SELECT event_id, CASE WHEN (row_number() OVER (ORDER BY event_id) - 1) % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT event_id FROM collisions)
