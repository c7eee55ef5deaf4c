-- How many requests each address sent with each visit token.
SELECT src_ip, token, count(DISTINCT event_id) AS requests
FROM (
    SELECT *, list_filter(
        string_split(query_string, '&'), lambda piece: starts_with(piece, 'sid=')
    )[1][5:] AS token
    FROM request_events
)
WHERE src_ip IS NOT NULL AND token <> ''
GROUP BY ALL
