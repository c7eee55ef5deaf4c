-- uses: distinct_requests
SELECT src_ip, event_date, count(*) AS request_count, count(DISTINCT [user_agent]) AS agent_count,
    count(*) FILTER (switched) AS agent_switches, agent_switches / (count(*) - 1) AS switch_rate
FROM (
    SELECT *, row_number() OVER visit > 1 AND user_agent IS DISTINCT FROM lag(user_agent) OVER visit
        AS switched
    FROM distinct_requests
    WINDOW visit AS (PARTITION BY src_ip, event_date ORDER BY event_time, event_id)
)
GROUP BY src_ip, event_date
HAVING agent_count >= 5
