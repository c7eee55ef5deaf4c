-- uses: attributable_requests
SELECT src_ip, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) AS request_count, count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx_count,
    sum(if(bytes_sent > 0, bytes_sent, 0))::BIGINT AS bytes_total,
    last(user_agent ORDER BY event_time, event_id) AS last_user_agent,
    last(path ORDER BY event_time, event_id) AS last_path
FROM attributable_requests
GROUP BY src_ip
