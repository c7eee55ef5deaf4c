-- uses: sessionize_continuous(request_events = on_time_requests)
SELECT src_ip, user_agent, session_start_ts, session_end_ts, count(*) AS request_count,
    sum(if(bytes_sent > 0, bytes_sent, 0))::BIGINT AS bytes_total
FROM sessionize_continuous
JOIN (SELECT DISTINCT event_id, bytes_sent FROM on_time_requests) USING (event_id)
GROUP BY ALL
