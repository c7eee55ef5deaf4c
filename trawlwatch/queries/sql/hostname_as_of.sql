-- uses: distinct_requests, clean_hostname_lookup, hostname_changes
SELECT event_id, r.src_ip, event_time, update_id,
    if(update_id IS NULL, l.hostname, c.hostname) AS hostname
FROM distinct_requests r
LEFT JOIN clean_hostname_lookup l ON l.src_ip = r.src_ip
LEFT JOIN hostname_changes c ON c.src_ip = r.src_ip AND resolved_at <= event_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY resolved_at DESC, update_id DESC) = 1
