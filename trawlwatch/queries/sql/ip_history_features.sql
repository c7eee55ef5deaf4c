-- uses: distinct_sessions
WITH days AS (
    SELECT src_ip, session_date, count(*) AS session_count,
        count(*) FILTER (rule_score >= 2) AS flagged_count
    FROM distinct_sessions
    GROUP BY ALL
), past AS (
    SELECT d.*, d.session_date - e.session_date AS age, e.session_count AS sessions,
        e.flagged_count AS flagged
    FROM days d JOIN days e ON d.src_ip = e.src_ip AND e.session_date <= d.session_date
)
SELECT src_ip, session_date, session_count, flagged_count,
    sum(if(age BETWEEN 1 AND 7, sessions, 0))::BIGINT AS prior_sessions,
    sum(if(age BETWEEN 1 AND 7, flagged, 0))::BIGINT AS prior_flagged,
    count(*) FILTER (age BETWEEN 1 AND 7)::INT AS prior_active_days,
    session_date - max(age)::INT AS first_seen_date,
    min(age) FILTER (age > 0 AND flagged > 0)::INT AS days_since_flagged
FROM past
GROUP BY src_ip, session_date, session_count, flagged_count
