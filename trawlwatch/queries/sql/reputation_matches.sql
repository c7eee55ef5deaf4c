-- uses: distinct_requests
SELECT event_id, src_ip, event_time, count(*) AS active_reports, count(DISTINCT feed) AS active_feeds,
    first(report_id ORDER BY confidence DESC NULLS LAST, report_id) AS top_report_id,
    max(confidence) AS top_confidence,
    first(category ORDER BY confidence DESC NULLS LAST, report_id) AS top_category
FROM distinct_requests JOIN ip_reputation USING (src_ip)
WHERE epoch_us(listed_at) <= epoch_us(event_time)
    AND (expires_at IS NULL OR epoch_us(expires_at) > epoch_us(event_time))
GROUP BY event_id, src_ip, event_time
