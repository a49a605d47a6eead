SELECT id, t, h, rf, capture_id, fetched_at, status, body
FROM phone_captures
QUALIFY row_number() OVER (PARTITION BY id, t, h, rf ORDER BY fetched_at DESC, capture_id DESC) = 1
