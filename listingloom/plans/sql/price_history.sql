WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY seen_at, record_id) AS place,
           row_number() OVER (PARTITION BY listing_id, amount, currency, deal ORDER BY seen_at, record_id) AS place_at_price
    FROM typed_listings
    WHERE amount > 0
), stretches AS (
    SELECT listing_id, amount, currency, deal, min(place) AS first_place, min(seen_at) AS valid_from, count(*) AS sightings
    FROM numbered
    GROUP BY listing_id, amount, currency, deal, place - place_at_price
)
SELECT listing_id, (row_number() OVER history)::INTEGER AS version, amount, currency, deal, valid_from,
       lead(valid_from) OVER history AS valid_to, sightings,
       CASE WHEN lag([currency, deal]) OVER history = [currency, deal]
            THEN amount / lag(amount) OVER history END AS change_ratio
FROM stretches
WINDOW history AS (PARTITION BY listing_id ORDER BY first_place)
