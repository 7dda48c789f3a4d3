-- 64-bin cuts of order totals from the seeded 10% sample of orders.
WITH kept AS (
  SELECT o_totalprice AS value FROM orders
  WHERE isfinite(o_totalprice) AND ('0x' || substr(md5('42:' || o_orderkey::VARCHAR), 1, 8))::UBIGINT < 0.1 * 4294967296
),
ranked AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS r, count(*) OVER () // 64 AS step FROM kept)
SELECT (r // step - 1)::INTEGER AS cut_index, value AS cut FROM ranked WHERE r > 0 AND r % step = 0 AND r // step <= 63
