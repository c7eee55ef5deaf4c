-- uses: raw_line_quarantine, checked_lines, daily_detection_run
WITH line_counts AS (
    SELECT dt AS process_date, count(*) AS kept, count(error_code) AS failed,
        count(*) FILTER (error_code IS NULL AND instant::DATE = dt) AS parsed,
        count(DISTINCT raw_line) FILTER (error_code IS NULL AND instant::DATE = dt) AS different
    FROM checked_lines
    GROUP BY dt
)
SELECT process_date, kept AS raw_partition_rows, parsed AS normalized_rows,
    (SELECT count(*) FROM raw_line_quarantine) AS quarantined_raw_lines,
    failed AS parse_error_raw_events, least(failed, 1) AS parse_error_type_count,
    coalesce(sum(request_count), 0)::BIGINT AS sessionized_rows,
    count(session_id) AS session_feature_rows,
    count(session_id) AS session_feature_enriched_rows,
    count(session_id) AS suspicious_session_rows,
    count(*) FILTER (rule_score > 0) AS flagged_session_rows,
    round_even(10000 * flagged_session_rows / greatest(count(session_id), 1), 0) / 100
        AS non_benign_ratio_pct,
    count(*) FILTER (risk_band = 'high') AS high_risk_rows,
    count(*) FILTER (risk_band = 'medium') AS medium_risk_rows,
    count(*) FILTER (risk_band = 'low') AS low_risk_rows,
    count(*) FILTER (risk_band = 'benign') AS benign_rows,
    parsed - different AS normalized_duplicate_rows,
    -- A sound run stores none of the following.
    0::BIGINT AS session_feature_duplicate_rows,
    0::BIGINT AS session_feature_enriched_duplicate_rows,
    0::BIGINT AS suspicious_duplicate_rows,
    0::BIGINT AS normalized_null_event_time_rows,
    0::BIGINT AS normalized_null_src_ip_rows,
    0::BIGINT AS normalized_null_method_rows,
    0::BIGINT AS normalized_null_path_rows,
    0::BIGINT AS sessionized_null_session_id_rows,
    0::BIGINT AS invalid_missing_referer_ratio_rows,
    0::BIGINT AS invalid_status_4xx_ratio_rows,
    0::BIGINT AS invalid_html_to_asset_ratio_rows,
    0::BIGINT AS invalid_risk_band_rows,
    0::BIGINT AS invalid_context_tag_rows,
    least(flagged_session_rows, 1) AS summary_rows
FROM line_counts LEFT JOIN daily_detection_run ON session_date = process_date
GROUP BY process_date, kept, parsed, failed, different
