-- uses: distinct_requests, clean_hostname_lookup
SELECT event_date, lookup_status, count(DISTINCT src_ip) AS ip_count, count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS request_share
FROM (
    SELECT *, CASE
        WHEN src_ip IN (SELECT src_ip FROM clean_hostname_lookup) THEN 'resolved'
        WHEN src_ip IN (SELECT client FROM hostname_lookup) THEN 'unusable'
        ELSE 'absent'
    END AS lookup_status
    FROM distinct_requests
)
GROUP BY event_date, lookup_status
