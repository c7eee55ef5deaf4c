-- uses: utc_requests
SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count,
    count(*) - count(DISTINCT event_id) AS duplicate_rows,
    count(*) - count(event_time) AS null_event_time_rows,
    count(*) - count(src_ip) AS null_src_ip_rows,
    count(*) - count(method) AS null_method_rows,
    count(*) - count(path) AS null_path_rows,
    count(*) FILTER (method NOT IN (
        'GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'CONNECT', 'OPTIONS', 'TRACE', 'PATCH'
    )) AS invalid_method_rows,
    count(*) FILTER (status_code NOT BETWEEN 100 AND 599) AS invalid_status_rows,
    count(*) FILTER (bytes_sent < 0) AS negative_bytes_rows,
    null_event_time_rows + null_src_ip_rows + null_method_rows + null_path_rows = 0 AS dq_passed
FROM utc_requests
GROUP BY ingest_date
