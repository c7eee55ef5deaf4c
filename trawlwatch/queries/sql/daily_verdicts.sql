-- uses: rated_sessions(session_archive = session_features)
FROM rated_sessions
