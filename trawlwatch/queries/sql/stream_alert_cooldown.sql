-- uses: utc_requests(request_events = on_time_requests)
WITH RECURSIVE breaches AS (
    SELECT src_ip, date_trunc('minute', event_time) AS breach, count(*) AS requests
    FROM utc_requests
    GROUP BY ALL
    HAVING requests >= 30
), alerts(src_ip, alert_minute) AS (
    SELECT src_ip, min(breach) FROM breaches GROUP BY src_ip
    UNION ALL
    SELECT src_ip, min(breach)
    FROM alerts JOIN breaches USING (src_ip)
    WHERE breach >= alert_minute + INTERVAL 15 MINUTE
    GROUP BY src_ip
)
SELECT src_ip, alert_minute, first(requests ORDER BY breach) AS request_count,
    (count(*) - 1)::INT AS suppressed_breaches
FROM alerts JOIN breaches USING (src_ip)
WHERE breach BETWEEN alert_minute AND alert_minute + INTERVAL 14 MINUTE
GROUP BY src_ip, alert_minute
