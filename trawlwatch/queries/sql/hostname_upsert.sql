-- uses: clean_hostname_lookup, hostname_changes
SELECT * FROM (
    FROM hostname_changes
    QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY resolved_at DESC, update_id DESC) = 1
)
WHERE hostname IS NOT NULL
UNION ALL
SELECT src_ip, hostname, NULL, NULL
FROM clean_hostname_lookup ANTI JOIN hostname_changes USING (src_ip)
