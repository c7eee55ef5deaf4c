-- The addresses of archived sessions, with just enough columns to stand in for request_events.
SELECT DISTINCT src_ip, 0 AS event_id FROM session_archive
