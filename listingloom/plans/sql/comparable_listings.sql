SELECT own.listing_id,
       (row_number() OVER (PARTITION BY own.listing_id ORDER BY abs(own.area_m2 - other.area_m2), other.listing_id))
           ::INTEGER AS place,
       own.amount, other.listing_id AS comparable_id, other.amount AS comparable_amount,
       abs(own.area_m2 - other.area_m2)::DECIMAL(9, 2) AS area_gap
FROM priced_listings AS own
JOIN priced_listings AS other USING (city, district, deal, property_type)
WHERE own.rooms IS NOT DISTINCT FROM other.rooms AND own.listing_id <> other.listing_id
QUALIFY place <= 5
