WITH parsed AS (
    SELECT *, regexp_extract(compact_price, '^([0-9]{1,12})([A-Za-z]+)(|/Ay|/Gün)$', ['digits', 'letters', 'per']) AS part
    FROM plain_records
)
SELECT record_id, listing_id, seen_at,
       row_number() OVER (PARTITION BY listing_id ORDER BY seen_at DESC, record_id DESC) = 1 AS is_current,
       nullif(part.digits, '')::BIGINT AS amount,
       upper(nullif(part.letters, '')) AS currency,
       CASE WHEN part.digits = '' THEN NULL WHEN part.per = '/Ay' THEN 'month' WHEN part.per = '/Gün' THEN 'day'
            ELSE 'sale' END AS deal,
       plain['Kateqoriya'] AS property_type,
       plain['Şəhər'] AS city,
       nullif(regexp_extract(plain['Otaq Sayı'], '^[0-9]{1,4}$'), '')::INTEGER AS rooms,
       nullif(regexp_extract(plain['Mərtəbə'], '^[0-9]{1,4}$'), '')::INTEGER AS floor,
       nullif(regexp_extract(plain['Mərtəbə sayı'], '^[0-9]{1,4}$'), '')::INTEGER AS floors,
       replace(nullif(regexp_extract(plain['Sahə'], '^([0-9]{1,7}([.,][0-9]{1,2})?) m²$', 1), ''), ',', '.')
           ::DECIMAL(9, 2) AS area_m2
FROM parsed
