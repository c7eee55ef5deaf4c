-- uses: score_sessions
SELECT risk_band, count(*) AS total_sessions,
    count(*) FILTER (context_tag = 'known_bot_candidate') AS known_bot_candidate,
    round(10000 * known_bot_candidate / total_sessions) / 100 AS known_bot_pct,
    count(*) FILTER (context_tag = 'unresolved_host') AS unresolved_host,
    round(10000 * unresolved_host / total_sessions) / 100 AS unresolved_host_pct,
    count(*) FILTER (context_tag = 'no_context_signal') AS no_context_signal,
    round(10000 * no_context_signal / total_sessions) / 100 AS no_context_signal_pct
FROM score_sessions
GROUP BY risk_band
