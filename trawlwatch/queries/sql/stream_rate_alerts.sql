-- uses: utc_requests(request_events = on_time_requests)
SELECT src_ip, make_timestamp(opens * 1000000) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end, count(*) AS request_count,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx_count,
    count(*) FILTER (referer IS NULL) AS missing_referer_count
FROM (SELECT *, floor(sec / 30)::BIGINT * 30 - unnest([0, 30]) AS opens FROM utc_requests)
GROUP BY src_ip, opens
HAVING count(*) >= 30
