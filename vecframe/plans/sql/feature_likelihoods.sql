-- Unsmoothed share of each bin per class and dimension among the train rows.
WITH train AS (SELECT label, bins FROM binned_events WHERE split = 'train'),
cells AS (SELECT label, generate_subscripts(bins, 1) - 1 AS dim, unnest(bins) AS bin FROM train),
sizes AS (SELECT label, count(*) AS n_label FROM train GROUP BY label)
SELECT label, dim::INTEGER AS dim, bin::INTEGER AS bin, count(*) AS n, count(*) / max(n_label) AS likelihood
FROM cells JOIN sizes USING (label)
GROUP BY label, dim, bin
