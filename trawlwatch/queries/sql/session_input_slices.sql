-- uses: daily_inputs
SELECT process_date, event_date, count(*) AS request_count,
    count(DISTINCT (src_ip, user_agent)) AS actor_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM daily_inputs
WHERE process_date IN (SELECT event_date FROM daily_inputs)
GROUP BY ALL
