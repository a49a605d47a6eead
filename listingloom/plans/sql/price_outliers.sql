SELECT listing_id, city, deal, property_type, per_m2,
       count(*) OVER alike AS peers, median(per_m2) OVER alike AS peer_median,
       CASE WHEN per_m2 > 3 * peer_median THEN 'high' WHEN 3 * per_m2 < peer_median THEN 'low' END AS direction
FROM priced_listings
WINDOW alike AS (PARTITION BY city, deal, property_type)
QUALIFY peers >= 10 AND direction IS NOT NULL
