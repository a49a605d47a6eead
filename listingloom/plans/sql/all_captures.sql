-- The captures of all three kinds, each once.
SELECT 'index' AS kind, capture_id, fetched_at, status, body FROM index_captures
UNION
SELECT 'detail', capture_id, fetched_at, status, body FROM detail_captures
UNION
SELECT 'phone', capture_id, fetched_at, status, body FROM phone_captures
