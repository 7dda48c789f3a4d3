-- Distinct event ids whose seeded md5 hash falls below 10% of 2^32.
SELECT DISTINCT event_id FROM collisions
WHERE ('0x' || substr(md5('42:' || event_id::VARCHAR), 1, 8))::UBIGINT < 0.1 * 4294967296
