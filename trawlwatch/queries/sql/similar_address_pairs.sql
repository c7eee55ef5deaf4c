-- Every pair of addresses with 20 or more paths each and a Jaccard index of at least 0.7.
WITH fetched AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS paths
    FROM (SELECT DISTINCT src_ip, path FROM request_events)
    WHERE src_ip IS NOT NULL AND path IS NOT NULL
    QUALIFY paths >= 20
)
SELECT a.src_ip AS ip_a, b.src_ip AS ip_b, a.paths AS paths_a, b.paths AS paths_b,
    count(*) AS shared_paths, shared_paths / (paths_a + paths_b - shared_paths) AS jaccard
FROM fetched a JOIN fetched b ON a.path = b.path AND a.src_ip < b.src_ip
GROUP BY ip_a, ip_b, paths_a, paths_b
HAVING 10 * shared_paths >= 7 * (paths_a + paths_b - shared_paths)
