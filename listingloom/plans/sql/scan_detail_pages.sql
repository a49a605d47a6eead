SELECT url, capture_id, fetched_at, status, body
FROM detail_captures
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
