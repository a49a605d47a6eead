WITH monthly AS (
    SELECT *, date_trunc('month', timezone('UTC', seen_at))::DATE AS month
    FROM typed_listings
    WHERE currency = 'AZN' AND amount > 0 AND area_m2 > 0
    QUALIFY row_number() OVER (PARTITION BY listing_id, month ORDER BY seen_at DESC, record_id DESC) = 1
), medians AS (
    SELECT city, deal, property_type, month, count(*) AS listings, median(amount::DOUBLE / area_m2::DOUBLE) AS median_per_m2
    FROM monthly
    GROUP BY city, deal, property_type, month
)
SELECT *, CASE WHEN date_diff('month', lag(month) OVER months, month) = 1
               THEN median_per_m2 / lag(median_per_m2) OVER months END AS ratio_to_previous
FROM medians
WINDOW months AS (PARTITION BY city, deal, property_type ORDER BY month)
