-- uses: ipv4_addresses
WITH addresses AS (
    SELECT src_ip, count(DISTINCT event_id) AS request_count,
        ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS ip_number
    FROM request_events LEFT JOIN ipv4_addresses USING (src_ip)
    WHERE src_ip IS NOT NULL
    GROUP BY ALL
)
SELECT addresses.*, range_id, asn, network_name, network_kind
FROM addresses LEFT JOIN network_ranges ON ip_number BETWEEN first_ip AND last_ip
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY last_ip - first_ip, range_id) = 1
