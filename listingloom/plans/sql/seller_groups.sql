WITH RECURSIVE uses AS (
    SELECT DISTINCT listing_id, phone_number FROM advertised_numbers
), links AS (
    SELECT DISTINCT one.phone_number, other.phone_number AS linked FROM uses AS one JOIN uses AS other USING (listing_id)
), reached (phone_number, origin) AS (
    SELECT phone_number, phone_number FROM uses
    UNION
    SELECT linked, origin FROM reached JOIN links USING (phone_number) WHERE origin < linked
), members AS (
    SELECT phone_number, min(origin) AS seller_id FROM reached GROUP BY phone_number
), sellers AS (
    SELECT seller_id, count(DISTINCT phone_number) AS numbers, count(DISTINCT listing_id) AS listings
    FROM members JOIN uses USING (phone_number)
    GROUP BY seller_id
)
SELECT phone_number, seller_id, numbers, listings FROM members JOIN sellers USING (seller_id)
