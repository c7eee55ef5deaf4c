-- uses: score_sessions(session_archive = logged_sessions)
SELECT * FROM score_sessions
