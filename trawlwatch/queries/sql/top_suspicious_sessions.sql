-- uses: rated_sessions
SELECT session_date,
    row_number() OVER (
        PARTITION BY session_date
        ORDER BY rule_score DESC, requests_per_minute DESC NULLS LAST, session_id
    )::INT AS session_rank,
    session_id, src_ip, user_agent, session_start_ts AT TIME ZONE 'UTC' AS session_start_ts,
    request_count, requests_per_minute, rule_score, risk_band
FROM rated_sessions
WHERE rule_score > 0
QUALIFY session_rank <= 10
