-- uses: labelled_sessions
SELECT cut::INT AS min_score,
    count(*) FILTER (label = 'scraper') AS flagged_scrapers,
    count(*) FILTER (label = 'crawler') AS flagged_crawlers,
    count(*) FILTER (label = 'human') AS flagged_humans,
    scrapers - flagged_scrapers AS missed_scrapers,
    flagged_scrapers / nullif(count(label), 0) AS scraper_precision,
    flagged_scrapers / nullif(scrapers, 0) AS scraper_recall
FROM (
    SELECT unnest(range(1, 8)) AS cut, count(*) FILTER (label = 'scraper') AS scrapers
    FROM labelled_sessions
)
LEFT JOIN labelled_sessions ON rule_score >= cut
GROUP BY cut, scrapers
