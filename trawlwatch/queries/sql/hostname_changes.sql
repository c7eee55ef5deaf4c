-- Every update of a known client with the hostname that it leaves behind.
SELECT DISTINCT client AS src_ip,
    if(action = 'upsert' AND alias_list <> '[Errno 1] Unknown host',
        nullif(trim(hostname, ' '), ''), NULL) AS hostname,
    update_id, resolved_at AT TIME ZONE 'UTC' AS resolved_at
FROM hostname_updates
WHERE client IS NOT NULL
