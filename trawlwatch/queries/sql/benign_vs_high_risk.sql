-- uses: rated_sessions
WITH compared AS (
    SELECT risk_band, requests_per_minute AS "Requests per minute",
        mean_inter_request_gap AS "Inter-request gap (sec)", unique_paths AS "Unique paths",
        missing_referer_ratio AS "Missing referer ratio"
    FROM (FROM rated_sessions UNION ALL BY NAME SELECT NULL AS risk_band)
)
SELECT feature,
    round((avg(value) FILTER (risk_band = 'benign'))::DECIMAL(38, 10), 2)::DOUBLE AS benign,
    round((avg(value) FILTER (risk_band = 'high'))::DECIMAL(38, 10), 2)::DOUBLE AS high_risk
FROM compared UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (risk_band))))
GROUP BY feature
