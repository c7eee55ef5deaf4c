-- uses: utc_requests(request_events = on_time_requests)
SELECT report_id, src_ip, listed_at, count(*) FILTER (event_time < listed_at) AS requests_before,
    count(*) FILTER (event_time >= listed_at) AS requests_after,
    min(event_time) AS first_request_time, max(event_time) AS last_request_time
FROM (SELECT report_id, src_ip, listed_at AT TIME ZONE 'UTC' AS listed_at FROM ip_reputation)
JOIN utc_requests USING (src_ip)
WHERE event_time BETWEEN listed_at - INTERVAL 24 HOUR AND listed_at + INTERVAL 1 HOUR
GROUP BY ALL
