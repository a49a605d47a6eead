WITH planned AS (
    SELECT crawl_id, 4 * unnest(range(max_pages)) AS page_start FROM crawl_runs
)
SELECT crawl_id, page_start, 'https://listings.example/homelist/?start=' || page_start AS page_url, capture_id,
       CASE WHEN capture_id IS NULL THEN 'missing'
            WHEN status < 400 AND body IS NOT NULL THEN 'answered'
            ELSE 'failed' END AS state
FROM planned
LEFT JOIN scan_index_pages USING (crawl_id, page_start)
