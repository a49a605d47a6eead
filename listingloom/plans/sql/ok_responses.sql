SELECT kind, fetched_at, capture_id, status
FROM all_captures
WHERE status < 400 AND body IS NOT NULL
