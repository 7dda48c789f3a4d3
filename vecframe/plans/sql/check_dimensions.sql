-- Stored rows per feature-vector length; a null array has length null.
SELECT len(features)::INTEGER AS n_values, count(*) AS rows FROM collisions GROUP BY 1
