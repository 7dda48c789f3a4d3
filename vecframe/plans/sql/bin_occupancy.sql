-- Rows per dimension and bin over both splits, all 18 x 64 pairs.
WITH cells AS (
  SELECT generate_subscripts(bins, 1) - 1 AS dim, unnest(bins) AS bin FROM binned_events
),
counts AS (SELECT dim, bin, count(*) AS n FROM cells GROUP BY dim, bin),
grid AS (SELECT d.dim, b.bin FROM range(18) d(dim), range(64) b(bin))
SELECT g.dim::INTEGER AS dim, g.bin::INTEGER AS bin, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.dim) AS share
FROM grid g LEFT JOIN counts c ON c.dim = g.dim AND c.bin = g.bin
