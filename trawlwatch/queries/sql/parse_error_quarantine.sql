-- uses: checked_lines
SELECT line_id, dt AS process_date, raw_line, 'ValueError' AS error_type, error_code,
    CASE error_code
        WHEN 'line_pattern' THEN 'Invalid line: not in the combined log format'
        WHEN 'timestamp' THEN 'Invalid timestamp: ' || timestamp_text
        WHEN 'request_line' THEN 'Invalid request line: ' || request
        WHEN 'url' THEN 'Invalid host in request target: ' || request
        WHEN 'bytes' THEN 'Invalid byte count: ' || bytes_text
    END AS error_message,
    source_file, sha256(raw_line) AS line_hash
FROM checked_lines
WHERE error_code IS NOT NULL
