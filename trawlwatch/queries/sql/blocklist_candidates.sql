-- uses: distinct_sessions, clean_hostname_lookup
WITH records AS (
    SELECT src_ip, count(*) AS session_count,
        count(*) FILTER (rule_score >= 2) / count(*) AS flagged_share,
        count(DISTINCT session_date) FILTER (rule_score >= 4) AS high_risk_days,
        sum(request_count) FILTER (rule_score >= 4)::BIGINT AS high_risk_requests,
        max(session_date) AS last_seen_date, hostname
    FROM distinct_sessions LEFT JOIN clean_hostname_lookup USING (src_ip)
    GROUP BY src_ip, hostname
)
FROM records
WHERE high_risk_days >= 3 AND flagged_share >= 0.8 AND NOT EXISTS (
    FROM bot_signatures owner
    WHERE kind = 'domain' AND ends_with('.' || regexp_replace(
        translate(hostname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.$', ''
    ), '.' || lower(pattern)) AND NOT EXISTS (
        FROM distinct_sessions s
        WHERE s.src_ip = records.src_ip AND rule_score >= 4 AND NOT EXISTS (
            FROM bot_signatures agent
            WHERE agent.kind = 'user_agent' AND agent.crawler_name = owner.crawler_name AND contains(
                translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                lower(agent.pattern)
            )
        )
    )
)
