-- uses: distinct_sessions
SELECT distinct_sessions.*, verdict AS label
FROM distinct_sessions JOIN (
    FROM session_reviews
    QUALIFY row_number() OVER (
        PARTITION BY session_date, session_id ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
) USING (session_date, session_id)
WHERE verdict IN ('human', 'crawler', 'scraper')
