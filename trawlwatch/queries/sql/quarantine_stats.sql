-- uses: raw_line_quarantine, parse_error_quarantine
SELECT stage, reason, count(*) AS line_count, count(DISTINCT source_file) AS source_file_count,
    count(*) / (SELECT count(*) FROM access_log) AS line_share
FROM (
    SELECT 'ingest' AS stage, error_type AS reason, source_file FROM raw_line_quarantine
    UNION ALL
    SELECT 'parse', error_code, source_file FROM parse_error_quarantine
)
GROUP BY stage, reason
