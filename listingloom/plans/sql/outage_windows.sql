WITH bad_minutes AS (
    SELECT date_trunc('minute', fetched_at) AS minute_start,
           count(*) AS fetches,
           count(*) FILTER (status IS NULL OR status >= 400 OR body IS NULL) AS failures,
           count(*) FILTER (status = 429) AS throttled
    FROM all_captures
    GROUP BY minute_start
    HAVING 2 * failures > fetches
), stretches AS (
    SELECT *, epoch(minute_start) - 60 * row_number() OVER (ORDER BY minute_start) AS stretch FROM bad_minutes
)
SELECT min(minute_start) AS window_start, max(minute_start) + INTERVAL 1 MINUTE AS window_end,
       sum(fetches)::BIGINT AS fetches, sum(failures)::BIGINT AS failures, sum(throttled)::BIGINT AS throttled
FROM stretches
GROUP BY stretch
