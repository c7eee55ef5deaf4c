-- uses: attributable_requests
-- What each process date sees: its own requests and the last half hour of the day before.
SELECT event_date AS process_date, * FROM attributable_requests
UNION ALL
SELECT event_date + 1, * FROM attributable_requests WHERE event_time::TIME >= TIME '23:30:00'
