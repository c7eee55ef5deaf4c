-- uses: rated_sessions
SELECT session_date, risk_band,
    list_position(['high', 'medium', 'low', 'benign'], risk_band) AS severity_rank,
    count(*) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY session_date) AS session_share
FROM rated_sessions
GROUP BY session_date, risk_band
