-- uses: score_sessions(session_archive = distinct_archive)
FROM score_sessions
