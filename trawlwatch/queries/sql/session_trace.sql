-- uses: rated_sessions(session_archive = session_features)
SELECT session_date, session_id, event_order_in_session, rule_score, event_id, event_time,
    path_template, status_code, referer
FROM sessionize_daily
JOIN rated_sessions USING (session_date, session_id)
LEFT JOIN path_templates USING (path)
WHERE rule_score >= 4 AND event_order_in_session <= 10
