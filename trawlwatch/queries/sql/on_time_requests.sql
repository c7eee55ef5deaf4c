-- The requests that streaming jobs use, in the shape of request_events.
SELECT *
FROM request_events
WHERE src_ip IS NOT NULL AND epoch_us(ingested_at) - epoch_us(event_time) BETWEEN 0 AND 7200000000
