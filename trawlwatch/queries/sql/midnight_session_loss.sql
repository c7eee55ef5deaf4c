-- uses: sessionize_continuous
SELECT event_time::DATE AS event_date, count(*) AS request_count,
    count(*) FILTER (session_date < event_time::DATE) AS lost_requests,
    count(DISTINCT session_id) FILTER (session_date < event_time::DATE) AS cut_sessions,
    lost_requests / request_count AS lost_share
FROM sessionize_continuous
GROUP BY event_date
