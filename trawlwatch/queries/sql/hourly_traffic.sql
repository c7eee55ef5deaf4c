-- uses: utc_requests
WITH timed AS (
    SELECT DISTINCT *, date_trunc('hour', event_time) AS hour_start FROM utc_requests
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM timed
)
SELECT hour_start, count(event_id) AS request_count, count(DISTINCT src_ip) AS ip_count,
    sum(if(bytes_sent > 0, bytes_sent, 0))::BIGINT AS bytes_total,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx_count,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS status_5xx_count,
    count(event_id) - count(referer) AS missing_referer_count
FROM hours LEFT JOIN timed USING (hour_start)
GROUP BY hour_start
