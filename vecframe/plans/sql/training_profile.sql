-- Train rows, distinct classes and the widest bins array.
SELECT count(*) AS rows, count(DISTINCT label) AS classes, max(len(bins))::INTEGER AS dims
FROM binned_events
WHERE split = 'train'
