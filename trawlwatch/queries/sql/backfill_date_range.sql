-- uses: run_validation
WITH calendar AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
        AS process_date
    FROM run_metrics
)
SELECT process_date, if(dq_passed, 'success', 'failed') AS status,
    CASE WHEN dq_passed IS NULL THEN 'missing_input' WHEN NOT dq_passed THEN 'validation' END
        AS failure,
    coalesce(raw_partition_rows, 0) AS raw_lines,
    coalesce(suspicious_session_rows, 0) AS session_count,
    coalesce(flagged_session_rows, 0) AS flagged_session_count,
    coalesce(high_risk_rows, 0) AS high_risk_session_count
FROM calendar LEFT JOIN run_metrics USING (process_date) LEFT JOIN run_validation USING (process_date)
