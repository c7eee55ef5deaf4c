-- uses: rated_sessions
SELECT DISTINCT * FROM rated_sessions
