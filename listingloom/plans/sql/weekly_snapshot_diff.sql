WITH snapshots AS (
    SELECT listing_id, date_trunc('week', timezone('UTC', seen_at))::DATE AS week_start, title, category, price,
           min(week_start) OVER (PARTITION BY listing_id) AS first_week
    FROM saved_listings
    QUALIFY row_number() OVER (PARTITION BY listing_id, week_start ORDER BY seen_at DESC, record_id DESC) = 1
), compared AS (
    SELECT week_start, listing_id,
           CASE WHEN this.price IS NULL THEN 'gone'
                WHEN week_start = this.first_week THEN 'new'
                WHEN earlier.price IS NULL THEN 'back'
                WHEN [this.title, this.category, this.price] <> [earlier.title, earlier.category, earlier.price]
                THEN 'changed' END AS change,
           earlier.price AS old_price, this.price AS new_price
    FROM snapshots AS this
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM snapshots) AS earlier USING (listing_id, week_start)
)
SELECT * FROM compared WHERE change IS NOT NULL AND week_start <= (SELECT max(week_start) FROM snapshots)
