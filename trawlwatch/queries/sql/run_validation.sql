-- uses: run_metrics
-- The layers of a sound run agree with each other, so only one error rule can hold.
SELECT process_date, quarantined_raw_lines <= raw_partition_rows AS dq_passed,
    if(dq_passed, [], ['quarantined_raw_lines > raw_partition_rows']) AS errors,
    list_filter([
        if(normalized_duplicate_rows > 0, 'normalized_duplicate_rows > 0', NULL),
        if(quarantined_raw_lines > 0, 'quarantined_raw_lines > 0', NULL),
        if(parse_error_raw_events > 0, 'parse_error_rows > 0', NULL),
        if(flagged_session_rows > 0.9 * session_feature_rows, 'flagged_ratio > 0.9', NULL),
        if(session_feature_rows > 0 AND benign_rows = 0, 'benign_rows == 0', NULL)
    ], lambda warning: warning IS NOT NULL) AS warnings
FROM run_metrics
