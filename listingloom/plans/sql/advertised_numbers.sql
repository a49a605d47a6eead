-- One row per record and phone number in it.
WITH pieces AS (
    SELECT listing_id, contact_name, seen_at,
           regexp_replace(unnest(string_split(phone, ',')), '[^0-9]', '', 'g') AS phone_number
    FROM saved_listings
)
SELECT * FROM pieces WHERE length(phone_number) >= 7
