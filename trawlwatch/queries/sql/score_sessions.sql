-- uses: rated_sessions(session_archive = enrich_sessions)
SELECT * EXCLUDE (is_known_bot_ua, top_reasons, rule_score, risk_band),
    if(is_known_bot_domain OR is_known_bot_ua, 'known_bot_candidate',
        if(has_hostname, 'no_context_signal', 'unresolved_host')) AS context_tag,
    rule_score, risk_band, top_reasons
FROM rated_sessions
