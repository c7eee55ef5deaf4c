WITH judged AS (
    SELECT client, trim(hostname, ' ') AS name,
        coalesce(name <> '' AND alias_list <> '[Errno 1] Unknown host', false) AS usable
    FROM hostname_lookup
    WHERE client IS NOT NULL
)
SELECT client AS src_ip, min(name) FILTER (usable) AS hostname,
    count(*) FILTER (usable) AS usable_rows, count(*) FILTER (NOT usable) AS dropped_rows,
    count(DISTINCT name) FILTER (usable) AS hostname_count
FROM judged
GROUP BY client
HAVING usable_rows > 0
