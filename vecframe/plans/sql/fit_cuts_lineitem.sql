-- 64-bin cuts over four line-item measures, every row counted, repeated cuts kept.
WITH kept AS (
  SELECT [l_quantity::DOUBLE, l_extendedprice::DOUBLE, l_discount::DOUBLE, l_tax::DOUBLE] AS v FROM lineitem
  WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
),
cells AS (SELECT generate_subscripts(v, 1) - 1 AS dim, unnest(v) AS value FROM kept),
ranked AS (
  SELECT dim, value, row_number() OVER (PARTITION BY dim ORDER BY value) - 1 AS r, count(*) OVER (PARTITION BY dim) // 64 AS step
  FROM cells
)
SELECT dim::INTEGER AS dim, (r // step - 1)::INTEGER AS cut_index, value AS cut
FROM ranked WHERE r > 0 AND r % step = 0 AND r // step <= 63
