-- uses: run_metrics
WITH wide AS (
    SELECT process_date, suspicious_session_rows AS sessions, normalized_rows AS normalized_events,
        parse_error_raw_events AS quarantined_raw_events, sessionized_rows AS sessionized_events,
        sessions AS session_features, sessions AS session_features_enriched,
        sessions AS suspicious_sessions, summary_rows AS daily_abuse_summary
    FROM run_metrics
)
SELECT process_date, layer, row_count,
    if(contains(layer, 'session'), sessions, NULL) AS distinct_sessions,
    if(layer <> 'sessionized_events', row_count = distinct_sessions, NULL) AS grain_ok
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (process_date, sessions)) INTO NAME layer VALUE row_count)
