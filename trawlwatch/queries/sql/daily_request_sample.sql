-- uses: utc_requests
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY event_time, event_id)::INT AS sample_rank,
    event_id, event_time, src_ip, user_agent, path
FROM utc_requests
WHERE event_time IS NOT NULL
QUALIFY sample_rank <= 100000
