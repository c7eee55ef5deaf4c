-- uses: distinct_sessions, labelled_sessions
WITH RECURSIVE policies AS (
    FROM (VALUES (1), (2), (4)) scores(min_score), (VALUES (1), (7)) lengths(block_days)
), blocks AS (
    SELECT min_score, block_days, src_ip, min(session_date) AS caused_on
    FROM policies JOIN distinct_sessions ON rule_score >= min_score
    GROUP BY ALL
    UNION ALL
    SELECT min_score, block_days, src_ip, min(session_date)
    FROM blocks JOIN distinct_sessions USING (src_ip)
    WHERE rule_score >= min_score AND session_date > caused_on + block_days
    GROUP BY ALL
), blocked AS (
    SELECT min_score, block_days, src_ip, true AS stopped,
        caused_on + unnest(generate_series(1, block_days))::INT AS session_date
    FROM blocks
), judged AS (
    SELECT min_score, block_days, session_date, count(stopped) AS stopped_sessions,
        sum(if(stopped, request_count, 0))::BIGINT AS stopped_requests,
        count(stopped) FILTER (label = 'scraper') AS stopped_scrapers,
        count(stopped) FILTER (label = 'crawler') AS stopped_crawlers,
        count(stopped) FILTER (label = 'human') AS stopped_humans,
        count(*) FILTER (label = 'scraper' AND stopped IS NULL) AS missed_scrapers
    FROM (FROM policies, distinct_sessions)
    LEFT JOIN (SELECT session_date, session_id, label FROM labelled_sessions)
        USING (session_date, session_id)
    LEFT JOIN blocked USING (min_score, block_days, src_ip, session_date)
    GROUP BY ALL
)
SELECT min_score, block_days, session_date, count(src_ip) AS blocked_ips,
    judged.* EXCLUDE (min_score, block_days, session_date)
FROM judged LEFT JOIN blocked USING (min_score, block_days, session_date)
GROUP BY ALL
