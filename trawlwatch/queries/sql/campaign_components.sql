-- uses: token_uses
WITH RECURSIVE reachable(src_ip, other) AS (
    SELECT src_ip, src_ip FROM token_uses
    UNION
    SELECT reachable.src_ip, onward.src_ip
    FROM reachable
    JOIN token_uses sent ON sent.src_ip = other
    JOIN token_uses onward ON onward.token = sent.token
), members AS (
    SELECT src_ip, min(other) AS campaign_id FROM reachable GROUP BY src_ip HAVING count(*) > 1
)
FROM members JOIN (
    SELECT campaign_id, count(DISTINCT src_ip) AS campaign_ips,
        count(DISTINCT token) AS campaign_tokens, sum(requests)::BIGINT AS campaign_requests
    FROM members JOIN token_uses USING (src_ip)
    GROUP BY campaign_id
) USING (campaign_id)
