-- uses: distinct_requests
SELECT src_ip, event_date, count(*) AS request_count, max(burst) AS peak_requests,
    first(event_time ORDER BY burst DESC, event_time) AS peak_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY src_ip ORDER BY sec RANGE 59 PRECEDING) AS burst
    FROM distinct_requests
)
GROUP BY src_ip, event_date
