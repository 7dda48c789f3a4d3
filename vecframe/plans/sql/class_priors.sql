-- Count and share of each class among the train rows.
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior
FROM binned_events
WHERE split = 'train'
GROUP BY label
