-- uses: utc_requests
SELECT * FROM utc_requests WHERE event_time IS NOT NULL AND src_ip IS NOT NULL
