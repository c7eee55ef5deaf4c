-- uses: attributable_requests
WITH gaps AS (
    SELECT src_ip, user_agent, sec,
        sec - lag(sec) OVER (PARTITION BY src_ip, user_agent ORDER BY sec) AS gap
    FROM attributable_requests
), numbered AS (
    SELECT *, count(*) FILTER (gap > timeout_sec) OVER (
        PARTITION BY timeout_sec, src_ip, user_agent ORDER BY sec
    ) AS visit
    FROM (SELECT *, unnest([300, 900, 1800, 3600, 7200]) AS timeout_sec FROM gaps)
)
SELECT timeout_sec, count(*) AS session_count, count(*) FILTER (n = 1) AS single_request_sessions,
    max(n) AS max_requests, avg(n) AS mean_requests, avg(duration) AS mean_duration_sec
FROM (
    SELECT timeout_sec, count(*) AS n, max(sec) - min(sec) AS duration
    FROM numbered
    GROUP BY timeout_sec, src_ip, user_agent, visit
)
GROUP BY timeout_sec
