-- uses: distinct_requests
WITH steps AS (
    SELECT *, if(sec - lag(sec) OVER visit <= 1800, lag(section) OVER visit, NULL) AS origin
    FROM distinct_requests
    WHERE path IS NOT NULL
    WINDOW visit AS (PARTITION BY src_ip, user_agent ORDER BY sec, event_id)
), weighed AS (
    SELECT *,
        max(if(origin IS NULL, event_time, NULL)) OVER (
            PARTITION BY src_ip, user_agent ORDER BY sec, event_id
        ) AS session_start_ts,
        (count(*) OVER (PARTITION BY origin, section) + 1)
            / (count(*) OVER (PARTITION BY origin) + count(DISTINCT section) OVER ()) AS probability
    FROM steps
)
SELECT src_ip, user_agent, session_start_ts, count(*) AS move_count, avg(-ln(probability)) AS surprise
FROM weighed
WHERE origin IS NOT NULL
GROUP BY ALL
