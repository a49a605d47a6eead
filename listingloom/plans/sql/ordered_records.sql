-- Each saved record once, numbered in crawl order.
SELECT *, row_number() OVER (ORDER BY crawl_id, page_start, card_pos, record_id) - 1 AS record_no
FROM (SELECT DISTINCT * FROM saved_listings)
