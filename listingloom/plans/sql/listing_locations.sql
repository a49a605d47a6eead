WITH pieces AS (
    SELECT typed_listings.listing_id, city,
           [regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               FOR piece IN string_split(title, ',')] AS title_pieces,
           -- Unicode's default rules keep the dot of a capital dotted I, which lower() here would drop.
           regexp_split_to_array(lower(replace(plain['Ünvan'], 'İ', 'i' || chr(775))),
                                 '[\t-\r\x1c-\x1f\x85\pZ,.]') AS words
    FROM typed_listings
    JOIN plain_records USING (record_id)
    WHERE is_current
)
SELECT listing_id, city,
       regexp_replace([p FOR p IN title_pieces IF ends_with(p, ' r.')][1], '[\t-\r\x1c-\x1f\x85\pZ]+r\.$', '') AS district,
       regexp_replace([p FOR p IN title_pieces IF ends_with(p, ' m.')][1], '[\t-\r\x1c-\x1f\x85\pZ]+m\.$', '') AS metro,
       nullif(array_to_string([word FOR word IN words IF word NOT IN ('', 'küç', 'küçəsi')], ' '), '') AS address
FROM pieces
