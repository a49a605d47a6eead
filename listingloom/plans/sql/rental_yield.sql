SELECT city, district, property_type,
       count(*) FILTER (deal = 'sale') AS sale_listings, count(*) FILTER (deal = 'month') AS rent_listings,
       median(per_m2) FILTER (deal = 'sale') AS sale_per_m2, median(per_m2) FILTER (deal = 'month') AS rent_per_m2,
       12 * rent_per_m2 / sale_per_m2 AS gross_yield
FROM priced_listings
WHERE city IS NOT NULL AND district IS NOT NULL AND property_type IS NOT NULL
GROUP BY city, district, property_type
HAVING sale_listings > 0 AND rent_listings > 0
