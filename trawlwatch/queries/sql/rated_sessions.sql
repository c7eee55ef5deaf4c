-- Every archived row with the rules that it fires, its score and its band.
SELECT *,
    list_filter([
        if(requests_per_minute >= 30, 'high_requests_per_minute', NULL),
        if(unique_paths >= 20, 'high_unique_paths', NULL),
        if(unique_path_templates >= 20, 'high_unique_path_templates', NULL),
        if(missing_referer_ratio >= 0.8, 'high_missing_referer_ratio', NULL),
        if(html_to_asset_ratio >= 3, 'high_html_to_asset_ratio', NULL),
        if(status_4xx_ratio >= 0.3, 'high_4xx_ratio', NULL),
        if(mean_inter_request_gap <= 2, 'low_mean_inter_request_gap', NULL)
    ], lambda reason: reason IS NOT NULL) AS top_reasons,
    len(top_reasons)::INT AS rule_score,
    ['benign', 'low', 'medium', 'medium', 'high'][least(rule_score, 4) + 1] AS risk_band
FROM session_archive
