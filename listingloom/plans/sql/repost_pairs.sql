WITH located AS (
    SELECT typed_listings.*, address
    FROM typed_listings
    JOIN listing_locations USING (listing_id)
    WHERE is_current AND area_m2 > 0
)
SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, abs(a.area_m2 - b.area_m2)::DECIMAL(9, 2) AS area_gap,
       CASE WHEN a.currency = b.currency AND a.amount > 0 AND b.amount > 0 THEN b.amount / a.amount END AS price_ratio
FROM located AS a
JOIN located AS b USING (city, address, deal, property_type)
WHERE a.rooms IS NOT DISTINCT FROM b.rooms AND a.floor IS NOT DISTINCT FROM b.floor AND a.listing_id < b.listing_id
  AND 20 * abs(a.area_m2 - b.area_m2) <= greatest(a.area_m2, b.area_m2)
