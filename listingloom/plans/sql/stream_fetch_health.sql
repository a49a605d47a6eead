WITH windowed AS (
    SELECT to_timestamp(300 * (epoch_us(fetched_at) // 300000000 - unnest([0, 1]))) AS window_start, status, body
    FROM all_captures
    WHERE kind = 'detail'
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS fetches,
       count(*) FILTER (status IS NULL OR status >= 400 OR body IS NULL) AS failures,
       count(*) FILTER (status = 429) AS throttled,
       2 * failures > fetches AS alert
FROM windowed
GROUP BY window_start
