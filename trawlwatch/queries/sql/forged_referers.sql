-- uses: distinct_requests
SELECT src_ip, event_date, count(*) AS internal_referers,
    count(*) FILTER (NOT backed) AS unbacked_referers,
    unbacked_referers / internal_referers AS unbacked_share
FROM (
    SELECT *, EXISTS (
        FROM distinct_requests seen
        WHERE seen.src_ip = r.src_ip AND seen.path = r.cited_page AND seen.event_id <> r.event_id
            AND r.sec - seen.sec BETWEEN 0 AND 1800
    ) AS backed
    FROM distinct_requests r
    WHERE cited_page IS NOT NULL
)
GROUP BY src_ip, event_date
