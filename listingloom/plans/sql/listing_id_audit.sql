SELECT listing_id,
       count(*) AS records,
       count(DISTINCT url) AS urls,
       regexp_full_match(listing_id, '[0-9]+') AS is_numeric,
       count(*) FILTER (regexp_extract_all(listing_code, '[0-9]+')[-1] <> listing_id) AS code_conflicts,
       count(*) - count(DISTINCT crawl_id) AS repeats_in_run
FROM ordered_records
GROUP BY listing_id
HAVING NOT is_numeric OR urls > 1 OR code_conflicts > 0 OR repeats_in_run > 0
