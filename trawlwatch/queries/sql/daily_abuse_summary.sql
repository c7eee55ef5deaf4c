-- uses: rated_sessions
WITH flagged AS (
    SELECT session_date AS event_date, * FROM rated_sessions WHERE rule_score > 0
), addresses AS (
    SELECT event_date,
        list({'src_ip': src_ip, 'session_count': n} ORDER BY n DESC, src_ip)[:5] AS top_flagged_ips
    FROM (SELECT event_date, src_ip, count(*) AS n FROM flagged GROUP BY ALL)
    GROUP BY event_date
), bands AS (
    SELECT event_date, sum(n)::BIGINT AS suspicious_session_count,
        sum(if(risk_band = 'high', n, 0))::BIGINT AS high_risk_session_count,
        sum(if(risk_band = 'medium', n, 0))::BIGINT AS medium_risk_session_count,
        sum(if(risk_band = 'low', n, 0))::BIGINT AS low_risk_session_count,
        list({'risk_band': risk_band, 'session_count': n} ORDER BY score DESC) AS distribution
    FROM (
        SELECT event_date, risk_band, count(*) AS n, max(rule_score) AS score
        FROM flagged GROUP BY ALL
    )
    GROUP BY event_date
)
SELECT * EXCLUDE (distribution), distribution AS risk_band_distribution
FROM bands JOIN addresses USING (event_date)
