-- uses: labelled_sessions, feature_values(session_archive = labelled_sessions)
WITH tried AS (
    SELECT DISTINCT feature, value AS threshold,
        count(*) FILTER (label = 'scraper') OVER fired AS true_positives,
        count(*) FILTER (label <> 'scraper') OVER fired AS false_positives,
        (SELECT count(*) FROM labelled_sessions WHERE label = 'scraper') AS scrapers
    FROM feature_values JOIN labelled_sessions USING (session_date, session_id)
    WHERE value IS NOT NULL AND feature <> 'session_duration_sec'
    WINDOW fired AS (
        PARTITION BY feature ORDER BY if(feature = 'mean_inter_request_gap', value, -value)
    )
)
SELECT * EXCLUDE (scrapers), scrapers - true_positives AS false_negatives,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1
FROM tried
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY f1 DESC, true_positives + false_positives) = 1
