-- uses: distinct_sessions
WITH reasons(place, reason) AS (
    VALUES (1, 'high_requests_per_minute'), (2, 'high_unique_paths'),
        (3, 'high_unique_path_templates'), (4, 'high_missing_referer_ratio'),
        (5, 'high_html_to_asset_ratio'), (6, 'high_4xx_ratio'), (7, 'low_mean_inter_request_gap')
)
SELECT a.reason AS rule_a, b.reason AS rule_b,
    count(*) FILTER (list_contains(top_reasons, a.reason)) AS count_a,
    count(*) FILTER (list_contains(top_reasons, b.reason)) AS count_b,
    count(*) FILTER (list_has_all(top_reasons, [a.reason, b.reason])) AS count_both,
    count(*) FILTER (top_reasons = [a.reason, b.reason]) AS count_only_pair,
    count_both / nullif(count(session_id), 0) AS jaccard
FROM reasons a
JOIN reasons b ON a.place < b.place
LEFT JOIN distinct_sessions ON list_has_any(top_reasons, [a.reason, b.reason])
GROUP BY a.reason, b.reason
