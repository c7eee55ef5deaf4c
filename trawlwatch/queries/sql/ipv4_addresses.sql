-- Every requesting address that is written as a canonical IPv4 address, with its four numbers.
SELECT *
FROM (
    SELECT DISTINCT src_ip, try_cast(string_split(src_ip, '.') AS BIGINT[]) AS octets
    FROM request_events
    WHERE regexp_full_match(src_ip, '\d{1,3}(\.\d{1,3}){3}')
)
WHERE list_max(octets) <= 255 AND array_to_string(octets, '.') = src_ip
