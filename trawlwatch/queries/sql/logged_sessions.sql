-- uses: session_features(request_events = logged_requests)
-- The sessions of the parsed log in the shape of session_archive.
SELECT * REPLACE (session_start_ts AT TIME ZONE 'UTC' AS session_start_ts) FROM session_features
