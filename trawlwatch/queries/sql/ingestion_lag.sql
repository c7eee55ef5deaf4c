-- uses: utc_requests
WITH lags AS (
    SELECT DISTINCT *, split_part(source_file, '/', 1) AS server,
        (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000 AS delay
    FROM utc_requests
    WHERE event_time IS NOT NULL
)
SELECT server, event_date, count(*) AS request_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 7200) AS late_count,
    count(*) FILTER (ingested_at::DATE > event_date) AS after_day_count,
    max(delay) AS max_lag_sec, list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_lag_sec
FROM lags
GROUP BY server, event_date
