-- uses: score_sessions
SELECT session_date, context_tag, count(*) AS session_count FROM score_sessions GROUP BY ALL
