-- uses: sessionize_continuous(request_events = on_time_requests), path_templates, asset_classes
SELECT src_ip, user_agent, session_start_ts, count(*) AS request_count,
    date_diff('second', session_start_ts, session_end_ts) AS duration,
    count(*) / if(duration = 0, 1, duration / 60) AS requests_per_minute,
    count(DISTINCT path) AS unique_paths,
    count(DISTINCT path_template) AS unique_path_templates,
    count(*) FILTER (referer IS NULL) / count(*) AS missing_referer_ratio,
    count(*) FILTER (NOT is_asset) / nullif(count(*) FILTER (is_asset), 0) AS html_to_asset_ratio,
    count(*) FILTER (status_code BETWEEN 400 AND 499) / count(*) AS status_4xx_ratio,
    duration / nullif(count(*) - 1, 0) AS mean_inter_request_gap
FROM sessionize_continuous
JOIN (SELECT DISTINCT event_id, path, referer, status_code FROM on_time_requests) USING (event_id)
LEFT JOIN path_templates USING (path)
LEFT JOIN asset_classes USING (path)
GROUP BY src_ip, user_agent, session_start_ts, session_end_ts
