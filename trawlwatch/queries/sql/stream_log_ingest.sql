-- uses: raw_line_quarantine, parse_error_quarantine, parse_access_log
SELECT line_id,
    CASE
        WHEN dt IS NULL THEN 'undated'
        WHEN error_code IS NOT NULL THEN 'failed'
        WHEN event_time IS NOT NULL THEN 'parsed'
        ELSE 'other_date'
    END AS outcome,
    coalesce(raw_line_quarantine.error_type, error_code) AS reason,
    dt, event_time, src_ip, path_template, status_code
FROM access_log
LEFT JOIN prepare_raw_partitions USING (line_id)
LEFT JOIN raw_line_quarantine USING (line_id)
LEFT JOIN parse_error_quarantine USING (line_id)
LEFT JOIN parse_access_log USING (line_id)
