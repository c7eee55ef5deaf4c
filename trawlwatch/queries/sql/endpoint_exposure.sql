-- uses: rated_sessions(session_archive = session_features)
SELECT path_template, count(*) AS request_count,
    count(*) FILTER (rule_score >= 2) AS flagged_requests,
    sum(if(rule_score >= 2 AND bytes_sent > 0, bytes_sent, 0))::BIGINT AS flagged_bytes,
    count(DISTINCT rated_sessions.src_ip) FILTER (rule_score >= 2) AS flagged_ips,
    flagged_requests / count(*) AS flagged_share
FROM sessionize_daily
JOIN rated_sessions USING (session_date, session_id)
JOIN path_templates USING (path)
JOIN (SELECT DISTINCT event_id, bytes_sent FROM request_events) USING (event_id)
GROUP BY path_template
