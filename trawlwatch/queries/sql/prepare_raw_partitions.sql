-- uses: log_instants
SELECT line_id, raw_line, instant::DATE AS dt, source_file
FROM access_log JOIN log_instants ON token = regexp_extract(raw_line, '\[([^\]]+)\]', 1)
