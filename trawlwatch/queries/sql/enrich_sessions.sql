-- uses: clean_hostname_lookup
WITH folded AS (
    SELECT s.* REPLACE (session_start_ts AT TIME ZONE 'UTC' AS session_start_ts), hostname,
        translate(hostname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS agent
    FROM session_archive s LEFT JOIN clean_hostname_lookup USING (src_ip)
)
SELECT * EXCLUDE (host, agent), hostname IS NOT NULL AS has_hostname,
    EXISTS (
        FROM bot_signatures
        WHERE kind = 'domain' AND ends_with(host, lower(pattern))
            AND NOT regexp_matches(left(host, length(host) - length(pattern)), '\w$')
    ) AS is_known_bot_domain,
    EXISTS (
        FROM bot_signatures WHERE kind = 'user_agent' AND contains(agent, lower(pattern))
    ) AS is_known_bot_ua
FROM folded
