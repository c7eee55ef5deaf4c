-- uses: distinct_sessions
WITH tested AS (
    SELECT *, unnest([
        'high_requests_per_minute', 'high_unique_paths', 'high_unique_path_templates',
        'high_missing_referer_ratio', 'high_html_to_asset_ratio', 'high_4xx_ratio',
        'low_mean_inter_request_gap'
    ]) AS reason
    FROM distinct_sessions
)
SELECT session_date, reason, count(*) FILTER (reason IN top_reasons) AS fired_sessions,
    fired_sessions / count(*) AS fired_share,
    count(*) FILTER (top_reasons = [reason]) AS otherwise_benign_sessions,
    count(*) FILTER (reason IN top_reasons AND rule_score IN (1, 2, 4)) AS lifted_sessions
FROM tested
GROUP BY session_date, reason
