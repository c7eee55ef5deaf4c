-- uses: sessionize_continuous
WITH gaps AS (
    SELECT *, date_diff(
        'second', lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time), event_time
    ) AS gap
    FROM (SELECT DISTINCT * EXCLUDE (event_order_in_session) FROM sessionize_continuous)
)
SELECT src_ip, user_agent, session_start_ts, count(*) AS request_count, avg(gap) AS mean_gap_sec,
    stddev_samp(gap) AS stddev_gap_sec, median(gap)::DOUBLE AS median_gap_sec,
    stddev_gap_sec / nullif(mean_gap_sec, 0) AS gap_variation
FROM gaps
GROUP BY src_ip, user_agent, session_start_ts
HAVING count(*) >= 10
