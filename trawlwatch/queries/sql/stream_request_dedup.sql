-- uses: utc_requests
SELECT DISTINCT event_id, event_date, event_time, src_ip, method, path, query_string, protocol,
    status_code, bytes_sent, referer, user_agent, ingested_at, source_file
FROM utc_requests
