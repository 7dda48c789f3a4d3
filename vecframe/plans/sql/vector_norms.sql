-- Every stored row's vector length and Euclidean norm (null if any element is null).
SELECT event_id, len(features)::INTEGER AS n_values,
       CASE WHEN features IS NULL OR list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN NULL
            ELSE sqrt(coalesce(list_sum(list_transform(features, lambda x: x * x)), 0.0)) END AS norm
FROM collisions
