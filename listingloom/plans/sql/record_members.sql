-- The names that each record has, with their positions and values.
WITH listed AS (
    SELECT record_no, ajax_data.id AS token_id,
           ['listing_id', 'url', 'title', 'category', 'price', 'listing_code', 'full_title']
               || [entry.key FOR entry IN coalesce(attrs, [])]
               || ['description', 'contact_name', 'date', 'phone'] AS names,
           [listing_id, url, title, category, price, listing_code, full_title]
               || [entry.value FOR entry IN coalesce(attrs, [])]
               || [description, contact_name, date, phone] AS texts
    FROM ordered_records
), members AS (
    SELECT record_no, token_id, generate_subscripts(names, 1) AS pos, unnest(names) AS name, unnest(texts) AS value
    FROM listed
)
SELECT record_no, pos, name, value
FROM members
WHERE value IS NOT NULL OR (name = 'phone' AND token_id <> '')
