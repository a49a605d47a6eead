WITH gaps AS (
    SELECT *, epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (PARTITION BY listing_id ORDER BY seen_at, record_id)) AS gap
    FROM ordered_records
), spells AS (
    SELECT *, count(*) FILTER (gap >= 336 * 3600000000) OVER (PARTITION BY listing_id ORDER BY seen_at, record_id) AS spell
    FROM gaps
)
SELECT listing_id, min(seen_at) AS spell_start, max(seen_at) AS spell_end, count(*) AS sightings,
       first(price ORDER BY seen_at, record_id) AS first_price, last(price ORDER BY seen_at, record_id) AS last_price
FROM spells
GROUP BY listing_id, spell
