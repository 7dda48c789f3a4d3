-- Invalid distinct events with the first reason that applies.
WITH flagged AS (
  SELECT DISTINCT event_id, run_id,
    CASE
      WHEN label IS NULL THEN 'null_label'
      WHEN label NOT IN (0, 1) THEN 'bad_label'
      WHEN features IS NULL THEN 'null_features'
      WHEN len(features) <> 18 THEN 'wrong_length'
      WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
      WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'non_finite'
    END AS reason
  FROM collisions
)
SELECT event_id, run_id, reason FROM flagged WHERE reason IS NOT NULL
