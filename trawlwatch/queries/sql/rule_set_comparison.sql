-- uses: distinct_sessions
WITH trials AS (
    SELECT *, unnest((SELECT list(rule_sets) FROM rule_sets)) AS trial FROM distinct_sessions
), scores AS (
    SELECT trial, risk_band, len(list_filter([
        requests_per_minute >= trial.requests_per_minute,
        unique_paths >= trial.unique_paths,
        unique_path_templates >= trial.unique_path_templates,
        missing_referer_ratio >= trial.missing_referer_ratio,
        html_to_asset_ratio >= trial.html_to_asset_ratio,
        status_4xx_ratio >= trial.status_4xx_ratio,
        mean_inter_request_gap <= trial.mean_inter_request_gap
    ], lambda fired: fired)) AS points
    FROM trials
)
SELECT trial.rule_set, risk_band AS default_band, CASE
    WHEN points >= trial.high_min_score THEN 'high'
    WHEN points >= trial.medium_min_score THEN 'medium'
    WHEN points >= trial.low_min_score THEN 'low'
    ELSE 'benign'
END AS trial_band, count(*) AS session_count
FROM scores
GROUP BY ALL
