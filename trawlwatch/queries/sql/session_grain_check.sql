SELECT session_date, count(*) AS row_count, count(DISTINCT session_id) AS distinct_sessions,
    row_count - distinct_sessions AS duplicate_rows, duplicate_rows = 0 AS grain_ok,
    count(DISTINCT session_id) FILTER (copies > 1) AS duplicated_sessions,
    count(DISTINCT session_id) FILTER (first_use < session_date) AS reused_ids
FROM (
    SELECT *, count(*) OVER (PARTITION BY session_date, session_id) AS copies,
        min(session_date) OVER (PARTITION BY session_id) AS first_use
    FROM session_archive
)
GROUP BY session_date
