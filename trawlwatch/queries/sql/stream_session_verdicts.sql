-- uses: rated_sessions(session_archive = streamed_session_features)
SELECT src_ip, user_agent, session_start_ts, request_count, requests_per_minute, unique_paths,
    rule_score, risk_band
FROM rated_sessions
