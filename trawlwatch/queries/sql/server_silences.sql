-- uses: utc_requests
WITH timed AS (
    SELECT split_part(source_file, '/', 1) AS server, event_time
    FROM utc_requests WHERE event_time IS NOT NULL
), gaps AS (
    SELECT server,
        lag(event_time) OVER (PARTITION BY server ORDER BY event_time) AS last_request_time,
        event_time AS next_request_time
    FROM timed
    UNION ALL
    SELECT server, max(event_time), NULL FROM timed GROUP BY server
)
SELECT *, date_diff('second',
    coalesce(last_request_time, (SELECT min(event_time) FROM timed)),
    coalesce(next_request_time, (SELECT max(event_time) FROM timed))) AS silent_sec
FROM gaps
WHERE silent_sec >= 15 * 60
