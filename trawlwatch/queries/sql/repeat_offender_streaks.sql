-- uses: distinct_sessions
SELECT src_ip, min(session_date) AS first_date, max(session_date) AS last_date,
    count(DISTINCT session_date)::INT AS streak_days, count(*) AS flagged_sessions,
    max(rule_score) AS max_score,
    max(session_date) = (SELECT max(session_date) FROM session_archive) AS is_ongoing
FROM (
    SELECT *,
        session_date - dense_rank() OVER (PARTITION BY src_ip ORDER BY session_date)::INT AS streak
    FROM distinct_sessions
    WHERE rule_score >= 2
)
GROUP BY src_ip, streak
HAVING streak_days >= 2
