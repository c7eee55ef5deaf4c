-- uses: daily_inputs
WITH ordered AS (
    SELECT *, row_number() OVER visit AS place, lag(event_time) OVER visit AS prev_event_time,
        sec - lag(sec) OVER visit AS gap
    FROM daily_inputs
    WINDOW visit AS (PARTITION BY process_date, src_ip, user_agent ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(if(gap <= 1800, 0, 1)) OVER (
        PARTITION BY process_date, src_ip, user_agent ORDER BY place
    )::BIGINT AS session_sequence
    FROM ordered
)
SELECT process_date AS session_date,
    sha256(concat_ws('||', src_ip, user_agent, session_sequence)) AS session_id,
    (place - min(place) OVER whole + 1)::INT AS event_order_in_session,
    event_id, src_ip, user_agent, event_time, prev_event_time, gap AS gap_from_prev_request_sec,
    if(gap <= 1800, 0, 1) AS is_new_session, session_sequence,
    count(*) OVER whole AS session_event_count,
    min(event_time) OVER whole AS session_start_ts, max(event_time) OVER whole AS session_end_ts,
    max(sec) OVER whole - min(sec) OVER whole AS session_duration_sec, path, status_code, referer
FROM numbered
WINDOW whole AS (PARTITION BY process_date, src_ip, user_agent, session_sequence)
QUALIFY session_start_ts::DATE = process_date
