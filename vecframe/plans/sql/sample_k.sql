-- The 10 valid points with the smallest (seeded md5 hash, id), ranked.
WITH valid AS (
  SELECT DISTINCT ON (point_id) point_id, features
  FROM points
  WHERE len(features) = 8 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
hashed AS (SELECT *, ('0x' || substr(md5('42:' || point_id::VARCHAR), 1, 8))::UBIGINT AS h FROM valid)
SELECT point_id, (row_number() OVER (ORDER BY h, point_id) - 1)::INTEGER AS rank, features
FROM hashed ORDER BY h, point_id LIMIT 10
