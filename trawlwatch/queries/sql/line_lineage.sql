-- uses: stream_log_ingest, daily_detection_run, sessionize_daily(request_events = logged_requests)
SELECT line_id, source_file, dt,
    if(outcome <> 'parsed', outcome, if(session_id IS NULL, 'past_midnight', 'scored')) AS fate,
    session_id, event_order_in_session, rule_score, risk_band, top_reasons
FROM access_log
JOIN stream_log_ingest USING (line_id)
LEFT JOIN sessionize_daily ON event_id = line_id
LEFT JOIN daily_detection_run USING (session_date, session_id)
