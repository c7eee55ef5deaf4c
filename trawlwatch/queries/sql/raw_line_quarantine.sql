-- uses: prepare_raw_partitions
SELECT line_id, raw_line, regexp_extract(raw_line, '\[([^\]]+)\]', 1) AS raw_timestamp,
    if(raw_timestamp = '', 'timestamp_missing', 'timestamp_parse_failed') AS error_type,
    if(raw_timestamp = '', 'Could not extract timestamp token from raw line.',
        'Failed to parse timestamp using format dd/MMM/yyyy:HH:mm:ss Z.') AS error_message,
    source_file
FROM access_log ANTI JOIN prepare_raw_partitions USING (line_id)
