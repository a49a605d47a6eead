SELECT (3 - bit_count(grouping(city, district, property_type)))::INTEGER AS depth, deal, city, district, property_type,
       count(*) AS listings, min(amount) AS min_amount, max(amount) AS max_amount,
       median(amount::DOUBLE) AS median_amount, median(per_m2) AS median_per_m2
FROM priced_listings
GROUP BY deal, ROLLUP (city, district, property_type)
