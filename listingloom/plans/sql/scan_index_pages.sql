SELECT crawl_id, page_start, capture_id, fetched_at, status, body
FROM index_captures
JOIN crawl_runs USING (crawl_id)
WHERE page_start >= 0 AND page_start % 4 = 0 AND page_start // 4 < max_pages
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_start ORDER BY fetched_at DESC, capture_id DESC) = 1
