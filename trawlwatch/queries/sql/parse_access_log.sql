-- uses: path_templates(request_events = logged_requests)
-- uses: asset_classes(request_events = logged_requests)
SELECT event_id AS line_id, event_time AT TIME ZONE 'UTC' AS event_time,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date, src_ip, method, raw_path, path,
    path_template, query_string, protocol, status_code, bytes_sent, referer, user_agent, is_asset,
    asset_type, is_robots_request, source_file, line_hash
FROM logged_requests JOIN path_templates USING (path) JOIN asset_classes USING (path)
