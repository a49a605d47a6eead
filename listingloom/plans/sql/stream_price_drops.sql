SELECT listing_id, amount, currency, deal, seen_at,
       max(amount) OVER (PARTITION BY listing_id, currency, deal) AS peak_amount,
       (peak_amount - amount) / peak_amount AS drop_share
FROM typed_listings
WHERE amount > 0
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seen_at DESC, record_id DESC) = 1 AND amount < peak_amount
