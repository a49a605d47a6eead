WITH checked AS (
    SELECT record_id, typed_listings.listing_id, unnest([
        CASE WHEN regexp_full_match(title, '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'no_title' END,
        CASE WHEN amount IS NULL OR amount = 0 THEN 'no_price' END,
        CASE WHEN price <> '' AND compact_price <> regexp_replace(plain['Qiymət'], '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g')
             THEN 'price_conflict' END,
        CASE WHEN city IS NULL THEN 'no_city' END,
        CASE WHEN plain['Sahə'] IS NOT NULL AND (area_m2 IS NULL OR area_m2 = 0) THEN 'bad_area' END,
        CASE WHEN plain['Otaq Sayı'] IS NOT NULL AND (rooms IS NULL OR rooms = 0) THEN 'bad_rooms' END,
        CASE WHEN floor > floors THEN 'floor_above_top' END
    ]) AS rule
    FROM typed_listings
    JOIN plain_records USING (record_id)
)
SELECT record_id, rule, listing_id FROM checked WHERE rule IS NOT NULL
