-- uses: distinct_requests, ipv4_addresses
WITH placed AS (
    SELECT *, array_to_string(octets[:3], '.') || '.0/24' AS subnet,
        date_trunc('hour', event_time) AS hour_start,
        count(*) OVER (PARTITION BY src_ip, user_agent, date_trunc('hour', event_time)) AS sent
    FROM distinct_requests JOIN ipv4_addresses USING (src_ip)
)
SELECT subnet, user_agent, hour_start, count(DISTINCT src_ip) AS ip_count, count(*) AS request_count,
    count(DISTINCT path) AS path_count, max(sent) AS max_ip_requests
FROM placed
GROUP BY subnet, user_agent, hour_start
HAVING ip_count >= 5
