-- uses: prepare_raw_partitions, log_line_fields, request_parts
-- Every dated line with its fields and the first check that it fails.
SELECT *, CASE
    WHEN NOT well_formed THEN 'line_pattern'
    WHEN instant IS NULL THEN 'timestamp'
    WHEN method IS NULL THEN 'request_line'
    WHEN bad_host THEN 'url'
    WHEN bytes_text = '-' THEN NULL
    WHEN NOT regexp_full_match(bytes_text, '[+-]?\d+') THEN 'bytes'
    WHEN try_cast(bytes_text AS BIGINT) IS NULL THEN 'bytes'
END AS error_code
FROM prepare_raw_partitions
JOIN log_line_fields USING (line_id)
LEFT JOIN log_instants ON token = timestamp_text
LEFT JOIN request_parts USING (request)
