-- uses: request_parts
SELECT line_id, method IS NOT NULL AS is_valid, method, raw_path, path, query_string, protocol
FROM access_log
LEFT JOIN (FROM request_parts WHERE NOT bad_host) ON request = split_part(raw_line, '"', 2)
WHERE len(string_split(raw_line, '"')) >= 3
