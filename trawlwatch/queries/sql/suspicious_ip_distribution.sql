-- uses: rated_sessions
WITH buckets(suspicious_sessions_bucket, fewest) AS (
    VALUES ('1', 1), ('2-5', 2), ('6-10', 6), ('11-20', 11), ('20+', 21)
)
SELECT suspicious_sessions_bucket, count(*) AS ip_count,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage
FROM (SELECT count(*) AS sessions FROM rated_sessions WHERE rule_score >= 2 GROUP BY src_ip)
ASOF JOIN buckets ON sessions >= fewest
GROUP BY suspicious_sessions_bucket
