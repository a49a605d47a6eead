WITH uses AS (
    SELECT listing_id, seen_at, unnest(attrs).key AS label FROM saved_listings
), spellings AS (
    SELECT label, count(DISTINCT listing_id) AS listings, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
           -- Unicode's default rules keep the dot of a capital dotted I, which lower() here would drop.
           regexp_replace(regexp_replace(lower(replace(label, 'İ', 'i' || chr(775))),
                                         '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'),
                          '^ |[ :]+$', '', 'g') AS folded
    FROM uses
    GROUP BY label
)
SELECT *, first_value(label) OVER (PARTITION BY folded ORDER BY listings DESC, label) AS preferred FROM spellings
