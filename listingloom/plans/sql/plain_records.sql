-- Each record once, with its price free of white space and the plain values of the usual labels.
WITH entries AS (
    SELECT record_id, unnest(attrs, recursive := true), generate_subscripts(attrs, 1) AS pos FROM ordered_records
), last_entries AS (
    SELECT record_id, regexp_replace(key, ':$', '') AS label,
           regexp_replace(regexp_replace(arg_max(value, pos), '<[^>]*>', '', 'g'),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS plain_value
    FROM entries
    GROUP BY record_id, label
), plain_labels AS (
    SELECT record_id, map_from_entries(list((label, nullif(plain_value, '')))) AS plain FROM last_entries GROUP BY record_id
)
SELECT *, regexp_replace(price, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS compact_price
FROM ordered_records
LEFT JOIN plain_labels USING (record_id)
