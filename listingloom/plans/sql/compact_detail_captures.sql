WITH captures AS (
    SELECT DISTINCT *, coalesce(status < 400 AND body IS NOT NULL, false) AS answered FROM detail_captures
)
SELECT capture_id, url, fetched_at, status, length(body)::INTEGER AS body_chars,
       row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1 AS is_latest,
       count(*) OVER (PARTITION BY url) AS url_captures
FROM captures
QUALIFY is_latest
     OR (answered AND row_number() OVER (PARTITION BY url, answered ORDER BY fetched_at DESC, capture_id DESC) = 1)
