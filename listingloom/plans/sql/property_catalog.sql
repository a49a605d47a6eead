WITH RECURSIVE verdicts AS (
    SELECT least(listing_a, listing_b) AS one, greatest(listing_a, listing_b) AS other,
           last(same_property ORDER BY reviewed_at, pair_id) AS verdict
    FROM repost_labels
    WHERE same_property IN (0, 1) AND listing_a <> listing_b
      AND listing_a IN (SELECT listing_id FROM saved_listings) AND listing_b IN (SELECT listing_id FROM saved_listings)
    GROUP BY one, other
), pairs AS (
    SELECT one, other FROM verdicts WHERE verdict = 1
    UNION
    (SELECT listing_a, listing_b FROM repost_pairs EXCEPT SELECT one, other FROM verdicts)
), links AS (
    SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
), reached (one, origin) AS (
    SELECT listing_id, listing_id FROM saved_listings
    UNION
    SELECT other, origin FROM reached JOIN links USING (one) WHERE origin < other
), members AS (
    SELECT one AS listing_id, min(origin) AS property_id FROM reached GROUP BY one
), disputes AS (
    SELECT a.property_id
    FROM verdicts JOIN members AS a ON a.listing_id = one JOIN members AS b ON b.listing_id = other
    WHERE verdict = 0 AND a.property_id = b.property_id
), records AS (
    SELECT *, row_number() OVER (ORDER BY seen_at, record_id) AS age
    FROM typed_listings JOIN (SELECT DISTINCT record_id, url, price FROM saved_listings) USING (record_id)
)
SELECT property_id, count(DISTINCT listing_id) AS listings, property_id IN (SELECT * FROM disputes) AS disputed,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen, arg_max(listing_id, age) AS listing_id,
       arg_max(url, age) AS url, arg_max(price, age) AS price, arg_max(property_type, age) AS property_type,
       arg_max(city, age) AS city, arg_max(rooms, age) AS rooms, arg_max(area_m2, age) AS area_m2
FROM members JOIN records USING (listing_id)
GROUP BY property_id
