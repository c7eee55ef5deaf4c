-- uses: distinct_sessions, network_enrichment(request_events = archived_addresses)
SELECT asn, network_name, network_kind, count(DISTINCT src_ip) AS ip_count,
    count(DISTINCT src_ip) FILTER (rule_score >= 2) AS flagged_ips, count(*) AS session_count,
    count(*) FILTER (rule_score >= 2) AS flagged_sessions,
    flagged_sessions / session_count AS flagged_share
FROM distinct_sessions JOIN network_enrichment USING (src_ip)
GROUP BY asn, network_name, network_kind
