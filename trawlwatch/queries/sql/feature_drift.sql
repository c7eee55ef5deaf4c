-- uses: feature_values
WITH cells AS (
    SELECT DISTINCT *, session_date > (SELECT max(session_date) - 7 FROM session_archive) AS recent
    FROM feature_values
), baseline AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS reached,
        count(*) OVER (PARTITION BY feature) AS total
    FROM cells
    WHERE NOT recent AND value IS NOT NULL
), edges AS (
    SELECT feature, min(value) AS edge
    FROM baseline JOIN range(1, 10) AS tenths(k) ON 10 * reached >= k * total
    GROUP BY feature, k
), bins AS (
    SELECT feature, count(*) FILTER (NOT recent) AS earlier, count(*) FILTER (recent) AS later,
        greatest(earlier / sum(earlier) OVER (PARTITION BY feature), 0.0001) AS b,
        greatest(later / sum(later) OVER (PARTITION BY feature), 0.0001) AS r
    FROM (
        SELECT *, (SELECT count(*) FROM edges e WHERE e.feature = c.feature AND edge < value) AS bin
        FROM cells c
    )
    GROUP BY feature, value IS NULL, bin
)
SELECT feature, coalesce(sum(earlier), 0)::BIGINT AS baseline_sessions,
    coalesce(sum(later), 0)::BIGINT AS recent_sessions,
    if(baseline_sessions > 0 AND recent_sessions > 0, sum((r - b) * ln(r / b)), NULL) AS psi
FROM unnest([
    'requests_per_minute', 'session_duration_sec', 'unique_paths', 'unique_path_templates',
    'missing_referer_ratio', 'html_to_asset_ratio', 'status_4xx_ratio', 'mean_inter_request_gap'
]) AS features(feature)
LEFT JOIN bins USING (feature)
GROUP BY feature
