-- uses: checked_lines
-- The parsed lines in the shape of request_events.
SELECT line_id AS event_id, instant AT TIME ZONE 'UTC' AS event_time, src_ip, method, raw_path, path,
    query_string, protocol, status_text::INT AS status_code,
    if(bytes_text = '-', NULL, try_cast(bytes_text AS BIGINT)) AS bytes_sent,
    nullif(referer, '-') AS referer, nullif(user_agent, '-') AS user_agent,
    NULL::TIMESTAMPTZ AS ingested_at, source_file, sha256(raw_line) AS line_hash
FROM checked_lines
WHERE error_code IS NULL AND instant::DATE = dt
