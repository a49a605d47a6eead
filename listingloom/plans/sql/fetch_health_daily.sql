SELECT kind, timezone('UTC', fetched_at)::DATE AS day,
       count(*) AS fetches,
       count(*) FILTER (status IS NULL) AS no_reply,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status >= 500) AS server_errors,
       count(*) FILTER (status < 400 AND body IS NULL) AS no_body,
       count(*) FILTER (status < 400 AND body IS NOT NULL) AS answered,
       (fetches - answered) / fetches AS failure_rate,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM all_captures
GROUP BY kind, day
