-- One row per archived row and feature, nulls included.
SELECT session_date, session_id, feature, value::DOUBLE AS value
FROM session_archive UNPIVOT INCLUDE NULLS (value FOR feature IN (
    requests_per_minute, session_duration_sec, unique_paths, unique_path_templates,
    missing_referer_ratio, html_to_asset_ratio, status_4xx_ratio, mean_inter_request_gap
))
