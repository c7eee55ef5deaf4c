-- Every quoted text that has the shape of a request line, taken apart step by step.
WITH texts AS (
    SELECT DISTINCT unnest(string_split(raw_line, '"')) AS request FROM access_log
), steps AS (
    SELECT request,
        regexp_extract(
            request,
            replace('(?s)^[_]*([A-Z]+)[_]+([^_]+)(?:[_]+(HTTP/\d.\d))?[_]*$', '_', '[:space:]'),
            ['method', 'target', 'protocol']
        ) AS parts,
        split_part(parts['target'], '#', 1) AS without_fragment,
        split_part(without_fragment, '?', 1) AS without_query,
        regexp_replace(without_query, '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS without_scheme,
        regexp_extract(without_scheme, '^//[^/]*') AS host,
        regexp_replace(without_scheme[length(host) + 1:], ';[^/]*$', '') AS bare_path
    FROM texts
)
SELECT request, regexp_matches(host, '[\[\]]') AS bad_host, parts.method AS method,
    parts.target AS raw_path, if(bare_path = '', '/', bare_path) AS path,
    nullif(without_fragment[length(without_query) + 2:], '') AS query_string,
    nullif(parts.protocol, '') AS protocol
FROM steps
WHERE parts.method <> ''
