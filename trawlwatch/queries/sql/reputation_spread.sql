-- uses: token_uses
WITH RECURSIVE spread(src_ip, token_count, listed_score, spread_score, step) AS (
    SELECT src_ip, count(DISTINCT token), coalesce(max(confidence), 0) / 100,
        coalesce(max(confidence), 0) / 100, 0
    FROM token_uses LEFT JOIN ip_reputation USING (src_ip)
    GROUP BY src_ip
    UNION ALL
    SELECT src_ip, token_count, listed_score, listed_score / 2 + avg(token_score) / 2, step + 1
    FROM (
        SELECT spread.*, avg(spread_score) OVER (PARTITION BY token) AS token_score
        FROM spread JOIN token_uses USING (src_ip)
        WHERE step < 10
    )
    GROUP BY src_ip, token_count, listed_score, step
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 10
