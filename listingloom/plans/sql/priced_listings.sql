-- The current records whose prices compare.
SELECT typed_listings.*, district, amount::DOUBLE / area_m2::DOUBLE AS per_m2
FROM typed_listings
JOIN listing_locations USING (listing_id)
WHERE is_current AND currency = 'AZN' AND amount > 0 AND area_m2 > 0
