WITH matched AS (
    SELECT line_id, regexp_extract(
        raw_line,
        -- In this template an underscore stands for ASCII white space.
        replace('^[_]*([^_]+)[_]+([^_]+)[_]+([^_]+)[_]+\[([^\]]+)\][_]+"([^"]*)"[_]+(\d{3})[_]+'
            || '([^_]+)[_]+"([^"]*)"[_]+"([^"]*)"([_]+"([^"]*)")?[_]*$', '_', '[:space:]'),
        ['src_ip', 'ident', 'auth_user', 'timestamp_text', 'request', 'status_text', 'bytes_text',
            'referer', 'user_agent', 'tail', 'extra']
    ) AS parts
    FROM access_log
), fields AS (
    SELECT line_id, unnest(parts) FROM matched WHERE parts.src_ip <> ''
)
SELECT line_id, src_ip IS NOT NULL AS well_formed, src_ip, ident, auth_user, timestamp_text,
    request, status_text, bytes_text, referer, user_agent, if(tail <> '', extra, NULL) AS extra
FROM access_log LEFT JOIN fields USING (line_id)
