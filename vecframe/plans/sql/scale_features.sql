-- Every stored row with each feature times -2.5.
SELECT event_id, list_transform(features, lambda x: x * -2.5) AS scaled FROM collisions
