-- Every valid timestamp token that occurs in the log, with its UTC instant.
WITH tokens AS (
    SELECT DISTINCT unnest(regexp_extract_all(
        raw_line, '\[(\d\d/[A-Za-z]{3}/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d)\]', 1
    )) AS token
    FROM access_log
), parts AS (
    SELECT token, try_strptime(token[1:20], '%d/%b/%Y:%H:%M:%S') AS wall_clock,
        if(token[22] = '-', -1, 1) * (token[23:24]::INT * 60 + token[25:26]::INT) AS offset_minutes
    FROM tokens
)
SELECT token, wall_clock - to_minutes(offset_minutes) AS instant
FROM parts
WHERE year(wall_clock) >= 1 AND abs(offset_minutes) <= 18 * 60
