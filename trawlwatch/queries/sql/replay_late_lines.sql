-- uses: checked_lines, daily_detection_run, run_metrics(access_log = punctual_lines)
WITH late AS (
    FROM checked_lines ANTI JOIN punctual_lines USING (line_id)
)
SELECT process_date,
    (SELECT count(*) FROM late WHERE dt = process_date) AS late_lines,
    process_date IN (
        SELECT dt FROM late
        UNION
        SELECT dt + 1 FROM late
        WHERE error_code IS NULL AND instant::DATE = dt AND instant::TIME >= TIME '23:30:00'
    ) AS replayed,
    coalesce(suspicious_session_rows, 0) AS sessions_before,
    coalesce(flagged_session_rows, 0) AS flagged_before,
    (SELECT count(*) FROM daily_detection_run WHERE session_date = process_date) AS sessions_after,
    (SELECT count(*) FROM daily_detection_run WHERE session_date = process_date AND rule_score > 0)
        AS flagged_after
FROM (SELECT DISTINCT dt AS process_date FROM checked_lines)
LEFT JOIN run_metrics USING (process_date)
