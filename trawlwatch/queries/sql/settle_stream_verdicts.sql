-- uses: stream_session_verdicts, daily_verdicts(request_events = delivered_requests)
SELECT coalesce(p.src_ip, d.src_ip) AS src_ip, coalesce(p.user_agent, d.user_agent) AS user_agent,
    coalesce(p.session_start_ts, d.session_start_ts) AS session_start_ts,
    coalesce(p.session_start_ts, d.session_start_ts)::DATE AS session_date,
    p.request_count AS provisional_requests, p.risk_band AS provisional_band,
    d.request_count AS daily_requests, d.risk_band AS daily_band,
    CASE
        WHEN p.risk_band IS NULL THEN 'added'
        WHEN d.risk_band IS NULL THEN 'withdrawn'
        WHEN d.risk_band = p.risk_band THEN 'confirmed'
        WHEN d.rule_score > p.rule_score THEN 'raised'
        ELSE 'lowered'
    END AS outcome
FROM stream_session_verdicts p FULL JOIN daily_verdicts d
    ON p.src_ip = d.src_ip AND p.session_start_ts = d.session_start_ts
    AND p.user_agent IS NOT DISTINCT FROM d.user_agent
