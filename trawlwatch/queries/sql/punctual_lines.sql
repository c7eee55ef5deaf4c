-- uses: prepare_raw_partitions
SELECT access_log.*
FROM access_log JOIN prepare_raw_partitions USING (line_id)
WHERE (received_at AT TIME ZONE 'UTC')::DATE <= dt
