WITH main_names AS (
    SELECT phone_number, contact_name AS main_name
    FROM advertised_numbers
    WHERE contact_name <> ''
    GROUP BY phone_number, contact_name
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY count(DISTINCT listing_id) DESC, contact_name) = 1
)
SELECT phone_number, count(DISTINCT listing_id) AS listings, count(DISTINCT nullif(contact_name, '')) AS contact_names,
       main_name, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM advertised_numbers
LEFT JOIN main_names USING (phone_number)
GROUP BY phone_number, main_name
