-- One row per distinct event and array position, values as stored.
WITH ev AS (SELECT DISTINCT ON (event_id) event_id, features FROM collisions)
SELECT event_id, (generate_subscripts(features, 1) - 1)::INTEGER AS dim, unnest(features) AS value FROM ev
