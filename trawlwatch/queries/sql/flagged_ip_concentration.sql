-- uses: distinct_sessions
SELECT src_ip, count(*) AS flagged_sessions, row_number() OVER ranking AS ip_rank,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_session_share,
    row_number() OVER ranking / count(*) OVER () AS cumulative_ip_share
FROM distinct_sessions
WHERE rule_score >= 2
GROUP BY src_ip
WINDOW ranking AS (ORDER BY count(*) DESC, src_ip)
