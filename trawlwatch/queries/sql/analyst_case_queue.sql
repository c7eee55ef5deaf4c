-- uses: ip_history_features, scored_archive, network_enrichment(request_events = archived_addresses)
WITH cases AS (
    SELECT *, count(*) OVER address AS flagged_sessions,
        (sum(request_count) OVER address)::BIGINT AS flagged_requests
    FROM scored_archive
    WHERE rule_score >= 2
    WINDOW address AS (PARTITION BY session_date, src_ip)
    QUALIFY row_number() OVER (address ORDER BY rule_score DESC, session_start_ts, session_id) = 1
)
SELECT session_date, src_ip,
    row_number() OVER (
        PARTITION BY session_date ORDER BY rule_score DESC, flagged_requests DESC, src_ip
    ) AS queue_rank,
    flagged_sessions, flagged_requests, session_id, rule_score, top_reasons, hostname, context_tag,
    asn, network_kind,
    (
        SELECT count(DISTINCT feed) FROM ip_reputation r
        WHERE r.src_ip = cases.src_ip AND epoch_us(listed_at) <= epoch_us(session_start_ts)
            AND (expires_at IS NULL OR epoch_us(expires_at) > epoch_us(session_start_ts))
    ) AS active_feeds,
    prior_flagged
FROM cases JOIN ip_history_features USING (src_ip, session_date) JOIN network_enrichment USING (src_ip)
