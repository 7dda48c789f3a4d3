-- Writing and reading back the binned sets returns every row unchanged.
SELECT event_id, label, split, bins FROM binned_events
