WITH durations AS (
    SELECT deal, (last_day - first_day)::INTEGER AS days, max(last_day) OVER () - last_day > 30 AS has_ended,
           count(*) OVER (PARTITION BY deal ORDER BY last_day - first_day DESC) AS at_risk
    FROM listing_lifespans
), counts AS (
    SELECT deal, days, at_risk, count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
    FROM durations
    GROUP BY deal, days, at_risk
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY deal ORDER BY days) AS survival FROM counts
