-- uses: utc_requests
WITH RECURSIVE reached(path, click_depth) USING KEY (path) AS (
    SELECT '/', 0
    UNION ALL
    SELECT link.path, min(reached.click_depth) + 1
    FROM reached JOIN utc_requests link ON link.cited_page = reached.path
    WHERE link.status_code BETWEEN 200 AND 399
        AND link.path NOT IN (SELECT path FROM recurring.reached)
    GROUP BY link.path
)
SELECT path, click_depth, count(DISTINCT event_id) AS request_count,
    count(DISTINCT event_id) FILTER (referer IS NULL) AS direct_requests
FROM utc_requests LEFT JOIN reached USING (path)
WHERE path IS NOT NULL
GROUP BY ALL
