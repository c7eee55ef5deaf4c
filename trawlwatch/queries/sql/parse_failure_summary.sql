-- uses: parse_error_quarantine
SELECT process_date, error_type, error_code, count(*) AS error_count
FROM parse_error_quarantine
GROUP BY ALL
