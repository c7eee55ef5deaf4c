-- uses: distinct_requests
WITH RECURSIVE parents AS (
    SELECT r.event_id, last(seen.event_id ORDER BY seen.sec, seen.event_id) AS parent_event_id
    FROM distinct_requests r JOIN distinct_requests seen
        ON seen.src_ip = r.src_ip AND seen.user_agent IS NOT DISTINCT FROM r.user_agent
        AND seen.path = r.cited_page
    WHERE (seen.sec, seen.event_id) < (r.sec, r.event_id) AND r.sec - seen.sec <= 1800
    GROUP BY r.event_id
), chains(event_id, parent_event_id, root_event_id, chain_depth) AS (
    SELECT event_id, NULL::BIGINT, event_id, 0
    FROM distinct_requests ANTI JOIN parents USING (event_id)
    UNION ALL
    SELECT parents.*, root_event_id, chain_depth + 1
    FROM parents JOIN chains ON parents.parent_event_id = chains.event_id
)
FROM chains
