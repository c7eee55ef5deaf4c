-- All delivered requests with plain UTC times, their epoch second, date, section and cited page.
SELECT * REPLACE (
        event_time AT TIME ZONE 'UTC' AS event_time, ingested_at AT TIME ZONE 'UTC' AS ingested_at
    ),
    epoch(event_time)::BIGINT AS sec,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    regexp_extract(path, '^[^/]*/?[^/]*') AS section,
    nullif(regexp_extract(referer, '^https://shop\.example(/[^?#]*)', 1), '') AS cited_page
FROM request_events
