-- uses: distinct_requests
WITH visits AS (
    SELECT *, lower(path) = '/robots.txt' AS is_robots_file,
        translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        min(if(is_robots_file, event_time, NULL)) OVER (PARTITION BY src_ip, user_agent)
            AS first_read_time
    FROM distinct_requests
    WHERE path IS NOT NULL
    QUALIFY first_read_time IS NOT NULL
), applicable AS (
    FROM visits JOIN robots_rules ON agent = '*' OR contains(folded, lower(agent))
    QUALIFY rank() OVER (PARTITION BY event_id ORDER BY agent = '*') = 1
), deciding AS (
    FROM applicable
    WHERE path_prefix <> '' AND starts_with(path, path_prefix)
    QUALIFY rank() OVER (PARTITION BY event_id ORDER BY length(path_prefix) DESC) = 1
), judged AS (
    SELECT *, event_time > first_read_time AND NOT is_robots_file AS is_later, event_id IN (
        SELECT event_id FROM deciding GROUP BY event_id HAVING bool_and(directive = 'disallow')
    ) AS is_forbidden
    FROM visits
)
SELECT src_ip, user_agent, first_read_time, count(*) FILTER (is_later) AS later_requests,
    count(*) FILTER (is_later AND is_forbidden) AS forbidden_requests,
    min(event_time) FILTER (is_later AND is_forbidden) AS first_violation_time
FROM judged
GROUP BY ALL
