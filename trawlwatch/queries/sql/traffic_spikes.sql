-- uses: distinct_requests
WITH per_address AS (
    SELECT section, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start, src_ip, count(*) AS n
    FROM distinct_requests
    WHERE path IS NOT NULL
    GROUP BY ALL
)
SELECT section, bucket_start, sum(n)::BIGINT AS request_count,
    coalesce(sum(sum(n)) OVER (
        PARTITION BY section ORDER BY bucket_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
    ), 0)::BIGINT AS prior_hour_count,
    count(*) AS ip_count, first(src_ip ORDER BY n DESC, src_ip) AS top_ip, max(n) AS top_ip_requests
FROM per_address
GROUP BY section, bucket_start
QUALIFY request_count >= 20 AND 3 * request_count > prior_hour_count
