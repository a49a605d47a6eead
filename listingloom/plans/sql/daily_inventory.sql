WITH live_days AS (
    SELECT *, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day FROM listing_lifespans
)
SELECT city, deal, day, count(*) AS live,
       count(*) FILTER (day = first_day) AS arrived, count(*) FILTER (day = last_day) AS departed
FROM live_days
GROUP BY city, deal, day
