-- uses: attributable_requests
WITH ordered AS (
    SELECT *, row_number() OVER visit AS place, sec - lag(sec) OVER visit AS gap
    FROM attributable_requests
    WINDOW visit AS (PARTITION BY src_ip, user_agent ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(if(gap <= 1800, 0, 1)) OVER (
        PARTITION BY src_ip, user_agent ORDER BY place
    )::BIGINT AS session_sequence
    FROM ordered
)
SELECT sha256(concat_ws('||', src_ip, user_agent, session_sequence)) AS session_id,
    (place - min(place) OVER whole + 1)::INT AS event_order_in_session,
    event_id, src_ip, user_agent, event_time, session_sequence,
    min(event_date) OVER whole AS session_date, min(event_time) OVER whole AS session_start_ts,
    max(event_time) OVER whole AS session_end_ts, count(*) OVER whole AS session_event_count
FROM numbered
WINDOW whole AS (PARTITION BY src_ip, user_agent, session_sequence)
