-- uses: sessionize_daily, path_templates, asset_classes
SELECT session_id, session_date, src_ip, user_agent, session_start_ts, count(*) AS request_count,
    count(*) / if(session_duration_sec = 0, 1, session_duration_sec / 60) AS requests_per_minute,
    session_duration_sec,
    count(DISTINCT path) AS unique_paths,
    count(DISTINCT path_template) AS unique_path_templates,
    count(*) FILTER (referer IS NULL) / count(*) AS missing_referer_ratio,
    count(*) FILTER (NOT is_asset) / nullif(count(*) FILTER (is_asset), 0) AS html_to_asset_ratio,
    count(*) FILTER (status_code BETWEEN 400 AND 499) / count(*) AS status_4xx_ratio,
    sum(gap_from_prev_request_sec)::DOUBLE / count(gap_from_prev_request_sec)
        AS mean_inter_request_gap
FROM sessionize_daily LEFT JOIN path_templates USING (path) LEFT JOIN asset_classes USING (path)
GROUP BY session_id, session_date, src_ip, user_agent, session_start_ts, session_duration_sec
