-- uses: clean_hostname_lookup
WITH claims AS (
    SELECT src_ip, crawler_name, count(DISTINCT event_id) AS request_count
    FROM request_events JOIN bot_signatures ON kind = 'user_agent' AND contains(
        translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        lower(pattern)
    )
    WHERE src_ip IS NOT NULL
    GROUP BY ALL
), hosts AS (
    SELECT src_ip, hostname, '.' || regexp_replace(
        translate(hostname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.$', ''
    ) AS dotted
    FROM clean_hostname_lookup
)
SELECT src_ip, crawler_name, request_count, hostname, CASE
    WHEN count(pattern) = 0 THEN 'unverifiable'
    WHEN hostname IS NULL THEN 'unresolved'
    WHEN bool_or(ends_with(dotted, '.' || lower(pattern))) THEN 'verified'
    ELSE 'spoofed'
END AS verdict
FROM claims
LEFT JOIN hosts USING (src_ip)
LEFT JOIN (FROM bot_signatures WHERE kind = 'domain') USING (crawler_name)
GROUP BY src_ip, crawler_name, request_count, hostname
