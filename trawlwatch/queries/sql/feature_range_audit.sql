-- uses: feature_values
SELECT session_date, feature, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(*) FILTER (
        value < 0 OR value > 1 AND feature IN ('missing_referer_ratio', 'status_4xx_ratio')
    ) AS out_of_range_rows,
    min(value) AS min_value, max(value) AS max_value,
    out_of_range_rows = 0
        AND (null_rows = 0 OR feature IN ('html_to_asset_ratio', 'mean_inter_request_gap')) AS passed
FROM feature_values
GROUP BY session_date, feature
