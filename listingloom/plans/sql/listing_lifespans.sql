-- Each listing's first and last day, with the city and deal of its current record.
SELECT listing_id, any_value(city) FILTER (is_current) AS city, any_value(deal) FILTER (is_current) AS deal,
       timezone('UTC', min(seen_at))::DATE AS first_day, timezone('UTC', max(seen_at))::DATE AS last_day
FROM typed_listings
GROUP BY listing_id
